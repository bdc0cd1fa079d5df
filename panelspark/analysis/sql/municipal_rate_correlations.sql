WITH ranked AS (
    SELECT feature, @mean_rank(PARTITION BY feature ORDER BY x) AS by_value,
           @mean_rank(PARTITION BY feature ORDER BY rate) AS by_rate
    FROM municipal_context_means
    WHERE students >= 20 AND x IS NOT NULL
)
SELECT feature, count(*) AS n, nullif(corr(by_value, by_rate), 'NaN') AS rho
FROM ranked
GROUP BY feature

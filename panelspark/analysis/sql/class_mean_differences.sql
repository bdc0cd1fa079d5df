WITH ranked AS (
    SELECT feature, x, literate,
           IF(x IS NULL, NULL, @mean_rank(PARTITION BY feature ORDER BY x NULLS LAST)) AS place
    FROM context_values
)
SELECT feature, count(x) AS n,
       favg(x) FILTER (WHERE literate = 0) AS mean0, favg(x) FILTER (WHERE literate = 1) AS mean1,
       mean1 - mean0 AS difference, difference / nullif(stddev_samp(x), 0) AS standardised,
       nullif(corr(place, literate), 'NaN') AS rho
FROM ranked
GROUP BY feature

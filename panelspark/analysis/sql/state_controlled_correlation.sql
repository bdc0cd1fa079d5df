WITH states AS (
    SELECT feature, id_uf, favg(x) AS mean, stddev_samp(x) AS deviation
    FROM context_values
    GROUP BY feature, id_uf
    HAVING min(x) < max(x)
), ranked AS (
    SELECT feature, literate,
           @mean_rank(PARTITION BY feature ORDER BY round((x - mean) / deviation, 9)) AS place
    FROM context_values JOIN states USING (feature, id_uf)
    WHERE x IS NOT NULL
)
SELECT feature, rho AS rho_raw, count(place) AS n_within,
       nullif(corr(place, literate), 'NaN') AS rho_within,
       100 * abs(rho_within / nullif(rho, 0)) AS retention_pct
FROM class_mean_differences LEFT JOIN ranked USING (feature)
GROUP BY feature, rho

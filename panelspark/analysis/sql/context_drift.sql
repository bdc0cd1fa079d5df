WITH years AS (
    SELECT feature, ano, 100 * count(x) / count(*) AS coverage, favg(x) AS mean,
           median(x) AS median, nullif(stddev_pop(x), 0) AS deviation
    FROM context_values
    GROUP BY ALL
)
SELECT feature, a.coverage AS coverage_pct_2024, b.coverage AS coverage_pct_2025,
       a.mean AS mean_2024, b.mean AS mean_2025, a.median AS median_2024, b.median AS median_2025,
       (b.mean - a.mean) / a.deviation AS shift
FROM years a JOIN years b USING (feature)
WHERE a.ano = 2024 AND b.ano = 2025

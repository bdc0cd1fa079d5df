WITH sizes AS (
    SELECT ctx_ibge_populacao_residente AS people,
           CASE WHEN ctx_ibge_area_km2 > 0 THEN people / ctx_ibge_area_km2 END AS density
    FROM analytic_base
    WHERE ano = 2024
), features AS (
    SELECT feature, x FROM context_values WHERE ano = 2024
    UNION ALL SELECT 'density', density FROM sizes
    UNION ALL SELECT 'log_population', ln(1 + IF(people < 0, 0, people)) FROM sizes
    UNION ALL SELECT 'log_density', ln(1 + IF(density < 0, 0, density)) FROM sizes
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY feature) AS deviation FROM features
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, median(x) AS median, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum,
       CASE WHEN n > 2 AND minimum < maximum
            THEN avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2)
       END AS skewness,
       CASE WHEN abs(skewness) < 0.5 THEN 'low' WHEN abs(skewness) < 1 THEN 'moderate'
            WHEN skewness IS NOT NULL THEN 'high' END AS skew_class
FROM centred
GROUP BY feature

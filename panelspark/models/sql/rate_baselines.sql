WITH places AS (
    SELECT ano, taxa_realizada AS truth, taxa_lag1, count(*) OVER (PARTITION BY ano) AS in_year,
           avg(taxa_realizada) FILTER (WHERE ano = 2024) OVER () AS mean
    FROM municipality_targets
    WHERE ano IN (2024, 2025) AND taxa_realizada > 0
), forecasts AS (
    SELECT *, unnest(['mean', 'previous', 'previous_or_mean']) AS baseline,
           unnest([mean, taxa_lag1, coalesce(taxa_lag1, mean)]) - truth AS miss
    FROM places
)
SELECT ano, baseline, count(*) AS n, 100 * count(*) / max(in_year) AS coverage_pct,
       avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       round(1 - avg(miss ** 2) / nullif(var_pop(truth), 0), 9) AS r2
FROM forecasts
WHERE miss IS NOT NULL
GROUP BY ALL

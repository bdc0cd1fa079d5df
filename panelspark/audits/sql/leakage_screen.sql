WITH ranked AS (
    SELECT feature,
           IF(x IS NULL, NULL, @mean_rank(PARTITION BY feature, x IS NULL ORDER BY x)) AS by_value,
           @mean_rank(PARTITION BY feature, x IS NULL ORDER BY score) AS by_score,
           literate
    FROM context_values
    WHERE ano = 2024
)
SELECT feature, count(by_value) AS n,
       nullif(corr(by_value, by_score), 'NaN') AS rho_score,
       nullif(corr(by_value, literate), 'NaN') AS rho_label,
       greatest(abs(rho_score), abs(rho_label)) AS abs_max,
       coalesce(abs_max >= 0.95, false) AS alert,
       starts_with(feature, 'ctx_inep_') AND NOT ends_with(feature, '_lag1')
           AND feature <> 'ctx_inep_mun_meta' AS unlagged
FROM ranked
GROUP BY feature

WITH predictors AS (
    SELECT ano, id_uf, id_municipio, feature, x
    FROM model_matrix UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^ctx_|_lag1$|^populacao$')))
), learned AS (
    SELECT feature, coalesce(median(x), 0) AS fill, bool_or(x IS NULL) AS flagged
    FROM predictors
    WHERE ano = 2024
    GROUP BY feature
), features AS (
    SELECT ano, id_uf, id_municipio, feature, coalesce(x, fill) AS filled
    FROM predictors JOIN learned USING (feature)
    UNION ALL
    SELECT ano, id_uf, id_municipio, feature || '_missing', (x IS NULL)::DOUBLE
    FROM predictors JOIN learned USING (feature)
    WHERE flagged
), scales AS (
    SELECT feature, avg(filled) AS mean,
           IF(min(filled) < max(filled), stddev_pop(filled), 1) AS deviation
    FROM features
    WHERE ano = 2024
    GROUP BY feature
)
SELECT features.*, (filled - mean) / deviation AS standardised
FROM features JOIN scales USING (feature)

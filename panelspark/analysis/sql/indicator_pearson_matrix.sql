WITH indicators AS (
    SELECT * FROM development_indicators_gold UNPIVOT INCLUDE NULLS (
        x FOR indicator IN (COLUMNS(* EXCLUDE (ano, id_municipio, nome_municipio)))
    )
)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), 'NaN') AS r
FROM indicators a JOIN indicators b ON a.id_municipio = b.id_municipio AND a.indicator < b.indicator
GROUP BY ALL

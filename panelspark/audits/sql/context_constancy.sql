WITH kinds AS (
    SELECT feature, dependencia_administrativa IS NULL AS whole, count(DISTINCT [x]) AS n
    FROM context_values
    WHERE ano = 2024
    GROUP BY feature, id_municipio, ROLLUP (dependencia_administrativa)
)
SELECT feature, max(n) FILTER (WHERE whole) AS max_values_per_municipality,
       @count(whole AND n > 1) AS varying_municipalities,
       max(n) FILTER (WHERE NOT whole) AS max_values_per_network,
       varying_municipalities = 0 AS constant
FROM kinds
GROUP BY feature

SELECT * EXCLUDE (mean), @round6(mean) AS x
FROM (
    SELECT ano, id_municipio, feature, favg(x) AS mean, count(*) AS students,
           100 * sum(literate) / count(*) AS rate
    FROM context_values
    GROUP BY ALL
)

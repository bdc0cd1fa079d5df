WITH vectors AS (
    SELECT ano, COLUMNS('^ctx_'), count(*) AS n FROM analytic_base GROUP BY ALL
), networks AS (
    SELECT ano, count(DISTINCT (id_municipio, dependencia_administrativa)) AS municipality_networks
    FROM analytic_base
    GROUP BY ano
)
SELECT ano, sum(n)::BIGINT AS students, count(*) AS vectors, municipality_networks,
       median(n) AS median_group, avg(n) AS mean_group, max(n) AS max_group
FROM vectors JOIN networks USING (ano)
GROUP BY ALL

WITH levels AS (
    SELECT ano, count(*) AS in_year, unnest([0, 1, 2, 3, 4, 5]) AS nivel_realizado
    FROM municipality_targets
    GROUP BY ano
)
SELECT ano, nivel_realizado,
       @count(risco_nao_atingir_meta = 0) AS met, @count(risco_nao_atingir_meta = 1) AS missed,
       count(id_municipio) - met - missed AS no_goal, count(id_municipio) AS municipalities,
       100 * municipalities / in_year AS level_share_pct,
       100 * avg(risco_nao_atingir_meta) AS missed_pct
FROM levels LEFT JOIN municipality_targets USING (ano, nivel_realizado)
GROUP BY ano, nivel_realizado, in_year

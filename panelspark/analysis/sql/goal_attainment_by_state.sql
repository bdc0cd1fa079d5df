SELECT ano, coalesce(id_uf::VARCHAR, 'all') AS state, count(*) AS municipalities,
       100 * avg(risco_nao_atingir_meta) AS missed_pct, 100 * avg(risco_educacional) AS at_risk_pct,
       100 * @count(nivel_realizado IN (0, 1)) / count(*) AS low_level_pct,
       avg(taxa_realizada) AS mean_rate, avg(meta) AS mean_goal,
       median(esforco_pactuado) AS median_effort
FROM municipality_targets
WHERE meta IS NOT NULL
GROUP BY ano, ROLLUP (id_uf)

SELECT r.*, own.meta, earlier.taxa_alfabetizacao AS taxa_lag1,
       len([cut FOR cut IN [40, 50, 60, 70, 80] IF taxa_realizada > cut])::INTEGER
           AS nivel_realizado,
       (taxa_realizada < 50)::INTEGER AS risco_educacional,
       (taxa_realizada < own.meta)::INTEGER AS risco_nao_atingir_meta,
       taxa_realizada - own.meta AS distancia_ate_a_meta,
       @round6(own.meta - taxa_lag1) AS esforco_pactuado
FROM municipal_rates r
LEFT JOIN municipality_results_gold own ON own.ano = r.ano AND own.id_municipio = r.id_municipio
LEFT JOIN municipality_results_gold earlier
       ON earlier.ano = r.ano - 1 AND earlier.id_municipio = r.id_municipio

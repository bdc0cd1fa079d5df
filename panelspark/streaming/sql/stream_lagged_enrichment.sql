SELECT DISTINCT s.linha, s.ano, s.id_uf, s.id_municipio, s.id_aluno, s.label_alfabetizado,
       town_before.taxa_alfabetizacao AS ctx_inep_mun_taxa_alfabetizacao_lag1,
       town_before.media_portugues AS ctx_inep_mun_media_portugues_lag1,
       town_before.percentual_participacao AS ctx_inep_mun_percentual_participacao_lag1,
       town.meta AS ctx_inep_mun_meta,
       state_before.taxa_alfabetizacao AS ctx_inep_uf_taxa_alfabetizacao_lag1,
       state_before.media_portugues AS ctx_inep_uf_media_portugues_lag1,
       state_before.percentual_participacao AS ctx_inep_uf_percentual_participacao_lag1,
       state.meta AS ctx_inep_uf_meta
FROM student_candidates s
LEFT JOIN municipality_results_gold town ON town.ano = s.ano AND town.id_municipio = s.id_municipio
LEFT JOIN municipality_results_gold town_before
       ON town_before.ano = s.ano - 1 AND town_before.id_municipio = s.id_municipio
LEFT JOIN state_results_gold state ON state.ano = s.ano AND state.id_uf = s.id_uf
LEFT JOIN state_results_gold state_before
       ON state_before.ano = s.ano - 1 AND state_before.id_uf = s.id_uf

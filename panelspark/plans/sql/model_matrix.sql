SELECT ano, p.id_uf, id_municipio, nome_municipio, regiao, alunos, pct_rede_municipal,
       taxa_realizada, risco_educacional, risco_nao_atingir_meta, p.meta, esforco_pactuado,
       taxa_lag1, participacao_lag1, proficiencia_lag1, populacao,
       ctx_atlas_idhm_longevidade, ctx_atlas_indice_gini,
       ctx_atlas_taxa_fora_escola_4a5, ctx_atlas_taxa_fora_escola_6a14,
       ctx_atu_educacao_infantil, ctx_atu_fundamental_anos_iniciais, ctx_fundeb_ponderador_nse_uf,
       ctx_ibge_area_km2, ctx_ibge_pct_esgoto_adequado, ctx_ibge_pct_populacao_rural,
       ctx_ibge_renda_domiciliar_per_capita_media,
       ctx_inep_uf_media_portugues_lag1, ctx_inep_uf_percentual_participacao_lag1
FROM municipality_year_panel p LEFT JOIN municipality_results_gold USING (ano, id_municipio)
WHERE ano IN (2024, 2025)

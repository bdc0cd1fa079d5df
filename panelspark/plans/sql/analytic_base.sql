WITH atu AS (
    SELECT ano, id_municipio, dependencia_administrativa AS rede,
           COLUMNS('^media_(.*)') AS "ctx_atu_\1"
    FROM class_size_municipal_gold
    WHERE localizacao = 'Total'
), atlas AS (
    SELECT id_municipio, COLUMNS(* EXCLUDE (ano, id_municipio, nome_municipio)) AS "ctx_atlas_\0"
    FROM development_indicators_gold
), ibge AS (
    SELECT ano, id_municipio, COLUMNS('^((populacao|area|pct|renda)_.*)') AS "ctx_ibge_\1"
    FROM population_gold
)
SELECT s.*,
       atu.* EXCLUDE (ano, id_municipio, rede),
       atlas.* EXCLUDE (id_municipio),
       town_index.valor_nse AS ctx_fundeb_nse_municipio,
       town_index.ponderador_nse AS ctx_fundeb_ponderador_nse_municipio,
       state_index.valor_nse AS ctx_fundeb_nse_uf,
       state_index.ponderador_nse AS ctx_fundeb_ponderador_nse_uf,
       ibge.* EXCLUDE (ano, id_municipio),
       town_before.taxa_alfabetizacao AS ctx_inep_mun_taxa_alfabetizacao_lag1,
       town_before.media_portugues AS ctx_inep_mun_media_portugues_lag1,
       town_before.percentual_participacao AS ctx_inep_mun_percentual_participacao_lag1,
       town_before.nivel_alfabetizacao AS ctx_inep_mun_nivel_alfabetizacao_lag1,
       town.meta AS ctx_inep_mun_meta,
       state_before.taxa_alfabetizacao AS ctx_inep_uf_taxa_alfabetizacao_lag1,
       state_before.media_portugues AS ctx_inep_uf_media_portugues_lag1,
       state_before.percentual_participacao AS ctx_inep_uf_percentual_participacao_lag1,
       state.meta AS ctx_inep_uf_meta
FROM students_gold s
LEFT JOIN atu
       ON atu.ano = s.ano AND atu.id_municipio = s.id_municipio
      AND atu.rede = @network(s.dependencia_administrativa)
LEFT JOIN atlas ON atlas.id_municipio = s.id_municipio
LEFT JOIN socioeconomic_index_gold town_index
       ON town_index.tipo_ente = 'municipio' AND town_index.ano = s.ano
      AND town_index.codigo_ente = s.id_municipio::BIGINT
LEFT JOIN socioeconomic_index_gold state_index
       ON state_index.tipo_ente = 'uf' AND state_index.ano = s.ano
      AND state_index.codigo_ente = s.id_uf
LEFT JOIN ibge ON ibge.ano = s.ano AND ibge.id_municipio = s.id_municipio
LEFT JOIN municipality_results_gold town ON town.ano = s.ano AND town.id_municipio = s.id_municipio
LEFT JOIN municipality_results_gold town_before
       ON town_before.ano = s.ano - 1 AND town_before.id_municipio = s.id_municipio
LEFT JOIN state_results_gold state ON state.ano = s.ano AND state.id_uf = s.id_uf
LEFT JOIN state_results_gold state_before
       ON state_before.ano = s.ano - 1 AND state_before.id_uf = s.id_uf

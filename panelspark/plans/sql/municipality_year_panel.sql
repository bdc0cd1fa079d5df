WITH means AS (
    SELECT ano, id_uf, id_municipio,
           100 * @count(dependencia_administrativa = 3) / count(*) AS pct_rede_municipal,
           avg(label_proficiencia) AS proficiencia_media,
           count(DISTINCT id_escola) AS escolas,
           round(avg(COLUMNS('^(ctx_.*)')), 9) AS "\1"
    FROM analytic_base
    GROUP BY ano, id_uf, id_municipio
)
SELECT * EXCLUDE (ctx_inep_mun_meta, ctx_inep_mun_taxa_alfabetizacao_lag1)
         RENAME (ctx_inep_mun_percentual_participacao_lag1 AS participacao_lag1,
                 ctx_inep_mun_media_portugues_lag1 AS proficiencia_lag1,
                 ctx_ibge_populacao_residente AS populacao),
       @region(id_uf) AS regiao
FROM municipality_targets JOIN means USING (ano, id_uf, id_municipio)

WITH placed AS (
    SELECT *, coalesce(@region(id_uf), 'none') AS regiao FROM analytic_base
)
SELECT IF(grouping(id_uf) = 1, 'regiao', 'uf') AS dimension,
       coalesce(id_uf::VARCHAR, regiao) AS group_name, regiao, count(*) AS alunos,
       avg(label_alfabetizado) AS literate_share, favg(ctx_atlas_idhm) AS idhm,
       favg(ctx_atlas_percentual_pobres) AS pct_pobres,
       favg(ctx_fundeb_nse_municipio) AS nse_municipio,
       favg(ctx_inep_mun_taxa_alfabetizacao_lag1) AS taxa_lag1
FROM placed
GROUP BY GROUPING SETS ((regiao), (regiao, id_uf))

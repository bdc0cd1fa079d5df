SELECT feature AS probe, coalesce(ano::VARCHAR, 'all') AS period, count(*) AS students,
       count(x) AS matched, 100 * count(x) / count(*) AS match_pct,
       100 * avg(literate) FILTER (WHERE x IS NOT NULL) AS rate_matched,
       100 * avg(literate) FILTER (WHERE x IS NULL) AS rate_unmatched
FROM context_values
WHERE feature IN (
    'ctx_atu_fundamental', 'ctx_atlas_idhm', 'ctx_fundeb_nse_municipio', 'ctx_fundeb_nse_uf',
    'ctx_ibge_area_km2', 'ctx_inep_mun_taxa_alfabetizacao_lag1', 'ctx_inep_mun_meta',
    'ctx_inep_uf_taxa_alfabetizacao_lag1', 'ctx_inep_uf_meta'
)
GROUP BY feature, ROLLUP (ano)

WITH listed AS (
    SELECT ano, id_municipio, nome_municipio, id_uf, sigla_uf,
           @round0(figure)::BIGINT AS populacao_residente
    FROM municipal_figures
    WHERE entidade = 'populacao' AND ano IN (2024, 2025)
    UNION ALL
    SELECT 2023, id_municipio, nome_municipio, id_uf, sigla_uf, NULL FROM census_structure_silver
)
SELECT listed.*, @round3(area_km2) AS area_km2, pct_populacao_rural, pct_esgoto_adequado,
       renda_domiciliar_per_capita_mediana, renda_domiciliar_per_capita_media
FROM listed LEFT JOIN census_structure_silver USING (id_municipio)

SELECT ano, id_municipio, @round2(distance) AS distancia_meta, distancia_meta >= 0 AS atingiu_meta,
       CASE WHEN distancia_meta >= 5 THEN 'Muito acima' WHEN distancia_meta >= 0 THEN 'Acima'
            WHEN distancia_meta >= -5 THEN 'Próximo' WHEN distancia_meta < -5 THEN 'Muito abaixo'
       END AS categoria_desempenho,
       CASE WHEN percentual_participacao >= 95 THEN 'Alta'
            WHEN percentual_participacao >= 80 THEN 'Média'
            WHEN percentual_participacao < 80 THEN 'Baixa'
       END AS faixa_participacao
FROM (
    SELECT *, @decimal(taxa_alfabetizacao) - @decimal(meta) AS distance
    FROM municipality_results_gold
)

WITH census AS (
    SELECT id_municipio, map(list(concat_ws('/', entidade, category)), list(figure)) AS cell
    FROM municipal_figures
    WHERE ano = 2022
    GROUP BY ALL
)
SELECT id_municipio, nome_municipio, id_uf, sigla_uf, figure AS area_km2,
       cell['situacao/total'] AS pop_total_censo,
       cell['situacao/urbana'] AS pop_urbana_censo,
       cell['situacao/rural'] AS pop_rural_censo,
       cell['esgoto/total'] AS dom_total_censo,
       cell['esgoto/rede geral, rede pluvial ou fossa ligada a rede'] AS dom_esgoto_adequado_censo,
       cell['esgoto/rede geral ou pluvial'] AS dom_rede_geral_censo,
       cell['esgoto/fossa septica ou fossa filtro ligada a rede'] AS dom_fossa_ligada_censo,
       cell['esgoto/nao tinham banheiro nem sanitario'] AS dom_sem_banheiro_censo,
       CASE WHEN pop_urbana_censo + pop_rural_censo > 0
            THEN @round6(pop_rural_censo / (pop_urbana_censo + pop_rural_censo))
       END AS pct_populacao_rural,
       CASE WHEN dom_total_censo - dom_sem_banheiro_censo > 0
            THEN @round6(dom_esgoto_adequado_censo / (dom_total_censo - dom_sem_banheiro_censo))
       END AS pct_esgoto_adequado,
       cell['renda_mediana'] AS renda_domiciliar_per_capita_mediana,
       cell['renda_media'] AS renda_domiciliar_per_capita_media
FROM municipal_figures JOIN census USING (id_municipio)
WHERE ano = 2022 AND entidade = 'area'

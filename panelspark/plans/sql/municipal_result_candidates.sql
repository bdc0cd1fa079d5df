SELECT linha,
       TRY_CAST(@integer(nu_ano_avaliacao) AS INTEGER) AS ano,
       @integer(co_uf) AS id_uf,
       @text(sg_uf) AS sigla_uf,
       @code(co_municipio) AS id_municipio,
       @text(no_municipio) AS nome_municipio,
       @number(pc_aluno_alfabetizado) AS taxa_alfabetizacao,
       @number(vl_media_lp) AS media_portugues
FROM ts_municipio
WHERE ano BETWEEN 2023 AND 2025 AND @valid(id_municipio) AND @integer(id_tipo_rede) = 3

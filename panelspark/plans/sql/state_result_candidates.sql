SELECT linha,
       TRY_CAST(@integer(nu_ano_avaliacao) AS INTEGER) AS ano,
       @integer(co_uf) AS id_uf,
       @text(sg_uf) AS sigla_uf,
       @number(pc_aluno_alfabetizado) AS taxa_alfabetizacao,
       @number(vl_media_lp) AS media_portugues
FROM ts_estado
WHERE ano BETWEEN 2023 AND 2025 AND id_uf IS NOT NULL AND sigla_uf IS NOT NULL
  AND @integer(id_tipo_rede) = 5

SELECT linha,
       TRY_CAST(@integer(nu_ano_avaliacao) AS INTEGER) AS ano,
       @integer(co_uf) AS id_uf,
       @code(co_municipio) AS id_municipio,
       @text(id_escola) AS id_escola,
       @text(id_aluno) AS id_aluno,
       @integer(co_caderno_lp) AS caderno,
       @integer(tp_serie) AS serie,
       @integer(tp_dependencia) AS dependencia_administrativa,
       @integer(in_presenca_lp) AS presenca,
       @integer(in_preenchimento_lp) AS preenchimento_caderno,
       CASE WHEN @number(vl_proficiencia_lp) IS NOT NULL THEN @integer(in_alfabetizado) END
           AS alfabetizado,
       @number(vl_proficiencia_lp) AS proficiencia,
       @number(vl_peso_aluno_lp) AS peso_aluno
FROM ts_aluno
WHERE ano BETWEEN 2023 AND 2025 AND @text(id_aluno) IS NOT NULL AND id_municipio IS NOT NULL
  AND dependencia_administrativa IN (2, 3)

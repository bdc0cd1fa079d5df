SELECT ano, coalesce(id_uf, TRY_CAST(id_municipio[:2] AS BIGINT)) AS id_uf, id_municipio,
       id_escola, id_aluno, dependencia_administrativa,
       proficiencia AS label_proficiencia, alfabetizado AS label_alfabetizado, linha
FROM students_silver
WHERE @valid(id_municipio)
  AND (proficiencia >= 743 AND alfabetizado = 1 OR proficiencia < 743 AND alfabetizado = 0)

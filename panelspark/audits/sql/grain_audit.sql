SELECT ano, count(*) AS row_count,
       count(*) - count(DISTINCT id_aluno) AS surplus_key_rows,
       count(*) - count(DISTINCT (id_aluno, id_escola, id_municipio)) AS surplus_identical_rows,
       count(DISTINCT id_aluno) AS students, count(DISTINCT id_escola) AS schools,
       count(DISTINCT id_municipio) AS municipalities, count(DISTINCT id_uf) AS states
FROM students_silver
GROUP BY ano

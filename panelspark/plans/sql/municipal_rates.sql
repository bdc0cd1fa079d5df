SELECT ano, id_uf, id_municipio, count(*) AS alunos,
       @count(label_alfabetizado = 1) AS alfabetizados,
       100 * alfabetizados / alunos AS taxa_realizada
FROM students_gold
GROUP BY ano, id_uf, id_municipio

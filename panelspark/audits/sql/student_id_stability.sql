WITH years AS (SELECT DISTINCT ano AS year_b FROM students_gold)
SELECT a.ano AS year_a, year_b, count(b.id_aluno) AS shared_ids,
       100 * avg((a.id_municipio = b.id_municipio)::INTEGER) AS same_municipality_pct,
       100 * avg((a.id_uf = b.id_uf)::INTEGER) AS same_state_pct,
       100 * avg((left(b.id_aluno, 2) = b.id_uf::VARCHAR)::INTEGER) AS prefix_is_state_pct
FROM students_gold a
JOIN years ON a.ano <= year_b
LEFT JOIN students_gold b ON b.ano = year_b AND b.id_aluno = a.id_aluno
GROUP BY ALL

WITH marked AS (
    SELECT *, linha IN (SELECT linha FROM ts_aluno WHERE starts_with(arquivo, '2025/')) AS is_new
    FROM student_candidates
)
SELECT ano,
       count(DISTINCT id_aluno) FILTER (WHERE NOT is_new) AS rows_before,
       count(DISTINCT id_aluno) AS rows_after,
       bool_or(is_new) AS rewritten
FROM marked
GROUP BY ano

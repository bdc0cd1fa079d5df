WITH places AS (
    SELECT concat(max((ano = 2023)::INTEGER), max((ano = 2024)::INTEGER),
                  max((ano = 2025)::INTEGER)) AS pattern,
           count(*) AS students
    FROM students_gold
    GROUP BY id_municipio
)
SELECT pattern, count(*) AS municipalities, sum(students)::BIGINT AS students,
       100 * count(*) / (SELECT count(*) FROM places) AS share_pct, pattern = '111' AS balanced
FROM places
GROUP BY pattern

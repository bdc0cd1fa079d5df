SELECT * EXCLUDE (linha)
FROM student_candidates
QUALIFY row_number() OVER (PARTITION BY ano, id_aluno ORDER BY linha) = 1

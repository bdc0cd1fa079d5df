WITH checks AS (
    SELECT unnest([
        ('min_count', true, (count(*) = 0)::BIGINT),
        ('years', true, 3 - count(DISTINCT ano)),
        ('not_null_ano', true, @count(ano IS NULL)),
        ('not_null_id_aluno', true, @count(id_aluno IS NULL)),
        ('not_null_id_municipio', true, @count(id_municipio IS NULL)),
        ('regex_id_municipio', true, count(*) FILTER (WHERE NOT @valid(id_municipio))),
        ('unique', true, count(*) - count(DISTINCT (ano, id_aluno))),
        ('network', true, @count(dependencia_administrativa NOT IN (2, 3))),
        ('label_cut', true, @count((alfabetizado = 1) <> (proficiencia >= 743))),
        ('not_null_id_uf', false, @count(id_uf IS NULL)),
        ('not_null_id_escola', false, @count(id_escola IS NULL)),
        ('range_proficiencia', false, @count(proficiencia NOT BETWEEN 0 AND 1500))
    ]::STRUCT(check_name VARCHAR, critical BOOLEAN, violations BIGINT)[], recursive := true),
    count(*) > 0 AND count(proficiencia) = 0 AS no_scores
    FROM students_silver
), judged AS (
    SELECT check_name, critical, violations,
           CASE WHEN violations = 0 AND NOT (no_scores AND check_name LIKE 'range%') THEN 'PASS'
                WHEN critical THEN 'FAIL' ELSE 'WARN' END AS status
    FROM checks
)
SELECT *, round(100 * avg((status = 'PASS')::INTEGER) OVER (), 1) AS score FROM judged

WITH students AS (
    SELECT (SELECT count(*) FROM class_size_candidates c
            WHERE c.ano = s.ano AND c.id_municipio = s.id_municipio AND c.localizacao = 'Total'
              AND c.dependencia_administrativa = @network(s.dependencia_administrativa)) AS atu,
           (SELECT count(*) FROM indicator_rows c WHERE c.id_municipio = s.id_municipio) AS atlas,
           (SELECT count(*) FROM index_rows c
            WHERE c.qualifies AND c.tipo_ente = 'municipio' AND c.ano = s.ano
              AND c.codigo_ente = s.id_municipio::BIGINT) AS fundeb_municipio,
           (SELECT count(*) FROM index_rows c
            WHERE c.qualifies AND c.tipo_ente = 'uf' AND c.ano = s.ano
              AND c.codigo_ente = s.id_uf) AS fundeb_uf,
           (SELECT count(*) FROM municipal_result_candidates c
            WHERE c.ano = s.ano - 1 AND c.id_municipio = s.id_municipio) AS inep_mun_lag1,
           (SELECT count(*) FROM state_result_candidates c
            WHERE c.ano = s.ano - 1 AND c.id_uf = s.id_uf) AS inep_uf_lag1
    FROM students_gold s
)
SELECT source, @count(found = 0) AS unmatched_students, @count(found > 1) AS multiplied_students,
       sum(greatest(found - 1, 0))::BIGINT AS surplus_rows, max(found) AS max_candidates,
       surplus_rows = 0 AS safe
FROM students UNPIVOT (found FOR source IN (COLUMNS(*)))
GROUP BY source

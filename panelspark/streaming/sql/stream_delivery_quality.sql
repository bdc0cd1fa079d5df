WITH records AS (
    SELECT coalesce(strftime(enviado_em AT TIME ZONE 'UTC', '%Y-%m-%d'), 'unknown') AS sent_day,
           @integer(nu_ano_avaliacao) AS ano, @text(id_aluno) AS id, @code(co_municipio) AS code,
           @number(vl_proficiencia_lp) AS score, @integer(in_presenca_lp) AS present,
           @integer(in_alfabetizado) AS literate
    FROM ts_aluno
)
SELECT sent_day, count(*) AS row_count,
       count(*) - @count(ano BETWEEN 2023 AND 2025) AS bad_year,
       @count(id IS NULL) AS missing_id,
       count(*) - count(*) FILTER (WHERE @valid(code)) AS bad_code,
       @count(score IS NULL) AS missing_score,
       @count(present = 0 AND score IS NOT NULL) AS absent_with_score,
       @count((literate = 1) <> (score >= 743)) AS label_conflicts
FROM records
GROUP BY sent_day

WITH records AS (
    SELECT split_part(arquivo, '/', 1) AS folder, @integer(nu_ano_avaliacao) AS ano FROM ts_aluno
)
SELECT folder, count(*) AS row_count, @count(ano IS NULL) AS null_years,
       count(DISTINCT ano) AS distinct_years, min(ano) AS min_year, max(ano) AS max_year,
       count(ano) FILTER (WHERE ano <> coalesce(@integer(folder), ano + 1)) AS foreign_rows,
       null_years + foreign_rows = 0 AS coherent
FROM records
GROUP BY folder

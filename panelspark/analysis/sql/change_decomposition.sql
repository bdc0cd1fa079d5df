WITH students AS (
    SELECT *, avg(ano) OVER (PARTITION BY id_municipio) AS town_year,
           avg(ano) OVER (PARTITION BY id_escola) AS school_year
    FROM students_gold
    WHERE ano IN (2024, 2025)
), grouped AS (
    SELECT ano, label_alfabetizado,
           unnest(['total', 'regiao', 'rede', 'municipio', 'escola']) AS dimension,
           unnest([
               'all', coalesce(@region(id_uf), 'none'), @network(dependencia_administrativa),
               CASE town_year WHEN 2024 THEN 'gone' WHEN 2025 THEN 'new' ELSE 'stable' END,
               CASE WHEN id_escola IS NULL THEN 'unknown' WHEN school_year = 2024 THEN 'gone'
                    WHEN school_year = 2025 THEN 'new' ELSE 'stable' END
           ]) AS group_name
    FROM students
)
SELECT dimension, group_name,
       @count(ano = 2024) AS students_2024, @count(ano = 2025) AS students_2025,
       100 * avg(label_alfabetizado) FILTER (WHERE ano = 2024) AS rate_2024,
       100 * avg(label_alfabetizado) FILTER (WHERE ano = 2025) AS rate_2025,
       rate_2025 - rate_2024 AS delta
FROM grouped
GROUP BY dimension, group_name

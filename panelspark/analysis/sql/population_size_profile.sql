WITH places AS (
    SELECT ano, id_municipio, populacao_residente AS people, area_km2,
           count(*) AS tested, sum(label_alfabetizado) AS literate
    FROM students_gold LEFT JOIN population_gold USING (ano, id_municipio)
    GROUP BY ALL
)
SELECT ano,
       CASE WHEN people IS NULL OR people < 0 THEN 'unknown'
            WHEN people < 5000 THEN 'Até 5 mil' WHEN people < 10000 THEN '5 a 10 mil'
            WHEN people < 20000 THEN '10 a 20 mil' WHEN people < 50000 THEN '20 a 50 mil'
            WHEN people < 100000 THEN '50 a 100 mil' WHEN people < 500000 THEN '100 a 500 mil'
            ELSE 'Mais de 500 mil' END AS band,
       count(*) AS municipalities, sum(tested)::BIGINT AS students,
       100 * sum(literate) / sum(tested) AS rate,
       median(CASE WHEN area_km2 > 0 THEN people / area_km2 END) AS median_density
FROM places
GROUP BY ALL

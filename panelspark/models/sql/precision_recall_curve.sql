SELECT DISTINCT s.ano, taxa_alfabetizacao AS threshold,
       count(*) OVER up_to AS flagged, (sum(1 - label_alfabetizado) OVER up_to)::BIGINT AS tp,
       tp / flagged AS "precision",
       tp / nullif(sum(1 - label_alfabetizado) OVER yearly, 0) AS recall,
       (flagged - tp) / nullif(sum(label_alfabetizado) OVER yearly, 0) AS false_positive_rate,
       sum(1 - label_alfabetizado) OVER yearly / count(*) OVER yearly AS prevalence
FROM students_gold s
JOIN municipality_results_gold r ON r.id_municipio = s.id_municipio AND r.ano = s.ano - 1
WHERE taxa_alfabetizacao IS NOT NULL
WINDOW yearly AS (PARTITION BY s.ano), up_to AS (PARTITION BY s.ano ORDER BY taxa_alfabetizacao)

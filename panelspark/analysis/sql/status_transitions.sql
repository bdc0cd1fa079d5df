WITH statuses AS (
    SELECT 'risco_educacional' AS subject, ano, concat(id_uf, '/', id_municipio) AS unit,
           risco_educacional AS status
    FROM municipality_targets
    UNION ALL
    SELECT 'risco_nao_atingir_meta', ano, concat(id_uf, '/', id_municipio), risco_nao_atingir_meta
    FROM municipality_targets
    WHERE meta <> 0 AND taxa_realizada <> 0
    UNION ALL
    SELECT 'label_alfabetizado', ano, id_aluno, label_alfabetizado FROM students_gold
), moves AS (
    SELECT subject, a.status AS status_2024, b.status AS status_2025, unit
    FROM statuses a JOIN statuses b USING (subject, unit)
    WHERE a.ano = 2024 AND b.ano = 2025
), combinations AS (
    SELECT unnest(['risco_educacional', 'risco_nao_atingir_meta', 'label_alfabetizado'])
               AS subject, *
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs (status_2024, status_2025)
)
SELECT subject, status_2024, status_2025, count(unit) AS units,
       100 * units / nullif(sum(units) OVER (PARTITION BY subject), 0) AS share_pct,
       100 * units / nullif(sum(units) OVER (PARTITION BY subject, status_2024), 0) AS row_pct
FROM combinations LEFT JOIN moves USING (subject, status_2024, status_2025)
GROUP BY subject, status_2024, status_2025

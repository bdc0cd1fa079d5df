WITH places AS (
    SELECT DISTINCT s.ano, s.id_municipio, taxa_alfabetizacao AS rate, nivel_alfabetizacao AS nivel
    FROM students_gold s
    LEFT JOIN municipality_results_gold r ON r.id_municipio = s.id_municipio AND r.ano = s.ano - 1
    WHERE s.ano IN (2024, 2025)
), ranked AS (
    SELECT *, rate + nivel IS NOT NULL AS complete,
           @mean_rank(PARTITION BY ano, complete ORDER BY rate) AS rate_rank,
           @mean_rank(PARTITION BY ano, complete ORDER BY nivel) AS level_rank,
           len([cut FOR cut IN [40, 50, 60, 70, 80] IF rate > cut]) AS derived
    FROM places
)
SELECT ano, count(*) AS municipalities,
       100 * @count(rate IS NULL) / count(*) AS missing_rate_pct,
       100 * @count(nivel IS NULL) / count(*) AS missing_level_pct,
       @count(complete) AS comparable,
       100 * avg((nivel = derived)::INTEGER) FILTER (WHERE complete) AS agreement_pct,
       nullif(corr(rate_rank, level_rank) FILTER (WHERE complete), 'NaN') AS rho
FROM ranked
GROUP BY ano

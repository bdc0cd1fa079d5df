WITH results AS (
    SELECT 'municipio' AS table_name, id_municipio AS place, * FROM municipality_results_gold
    UNION ALL BY NAME
    SELECT 'ufs' AS table_name, id_uf::VARCHAR AS place, * FROM state_results_gold
), checks AS (
    SELECT table_name, unnest([
        ('min_count', true, (count(*) = 0)::BIGINT, 1),
        ('years', true, 3 - count(DISTINCT ano), 1),
        ('unique', true, count(*) - count(DISTINCT (ano, place)), 1),
        ('not_null_id_uf', table_name = 'ufs', @count(id_uf IS NULL), 1),
        ('goal_missing', false, @count(meta IS NULL AND ano IN (2024, 2025)), 1),
        ('range_taxa_alfabetizacao', false,
            @count(taxa_alfabetizacao NOT BETWEEN 0 AND 100), count(taxa_alfabetizacao)),
        ('range_meta', false, @count(meta NOT BETWEEN 0 AND 100), count(meta)),
        ('range_percentual_participacao', false,
            @count(percentual_participacao NOT BETWEEN 0 AND 100), count(percentual_participacao))
    ]::STRUCT(check_name VARCHAR, critical BOOLEAN, violations BIGINT, filled BIGINT)[],
    recursive := true)
    FROM results
    GROUP BY table_name
)
SELECT table_name, check_name, critical, violations,
       CASE WHEN violations = 0 AND filled > 0 THEN 'PASS' WHEN critical THEN 'FAIL' ELSE 'WARN' END
           AS status,
       round(100 * avg((status = 'PASS')::INTEGER) OVER (PARTITION BY table_name), 1) AS score
FROM checks

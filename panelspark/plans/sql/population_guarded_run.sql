WITH declared (subject, years, categories) AS (
    VALUES ('populacao', [2024, 2025], []), ('area', [2022], []),
           ('renda_mediana', [2022], []), ('renda_media', [2022], []),
           ('situacao', [2022], ['total', 'urbana', 'rural']),
           ('esgoto', [2022], [
               'total', 'rede geral, rede pluvial ou fossa ligada a rede', 'rede geral ou pluvial',
               'fossa septica ou fossa filtro ligada a rede', 'nao tinham banheiro nem sanitario'
           ])
), counted AS (
    SELECT 'responses' AS guard, subject, 'WARN' AS severity,
           (SELECT count(*) FROM ibge_respostas WHERE entidade = subject)
           - (SELECT count(DISTINCT linha) FROM series_responses_to_bronze WHERE entidade = subject)
           AS findings
    FROM declared
    UNION ALL
    SELECT 'years', subject, 'BLOCK', len(years) - (
        SELECT count(DISTINCT ano) FROM series_responses_to_bronze
        WHERE entidade = subject AND list_contains(years, ano)
    )
    FROM declared
    UNION ALL
    SELECT 'categories', subject, 'BLOCK', len(categories) - (
        SELECT count(DISTINCT category) FROM municipal_figures
        WHERE entidade = subject AND ano = 2022 AND list_contains(categories, category)
    )
    FROM declared WHERE len(categories) > 0
    UNION ALL
    SELECT 'identity', check_name, status, violations FROM census_identity_checks
    UNION ALL
    SELECT 'no_area', 'populacao', 'WARN', count(DISTINCT id_municipio)
    FROM population_gold WHERE ano > 2023 AND area_km2 IS NULL
)
SELECT guard, subject, findings, IF(findings > 0 OR guard = 'identity', severity, 'OK') AS status,
       bool_and(findings = 0 OR severity <> 'BLOCK') OVER () AS published,
       IF(published, (SELECT count(*) FROM population_gold), 0) AS published_rows
FROM counted

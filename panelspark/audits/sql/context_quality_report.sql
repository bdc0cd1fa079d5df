WITH bounded AS (
    SELECT id_municipio, list_value(*COLUMNS('^(idhm|taxa_|percentual_)')) AS percents
    FROM indicator_rows
), counted AS (
    SELECT 'atu_municipios' AS table_name, MAP {
        'null_key': @count(id_municipio || localizacao || dependencia_administrativa IS NULL),
        'unique':
            count(*) - count(DISTINCT (ano, id_municipio, localizacao, dependencia_administrativa)),
        'code': count(*) FILTER (WHERE NOT @valid(id_municipio)),
        'negative': @count(negative)
    } AS found
    FROM class_size_sheet_rows
    WHERE municipal
    UNION ALL
    SELECT 'nse_entes', MAP {
        'null_key': @count(codigo_ente IS NULL),
        'unique': count(*) - count(DISTINCT (ano, codigo_ente)),
        'code': @count(codigo_ente BETWEEN 100 AND 999999),
        'weight_range': @count(ponderador_nse NOT BETWEEN 0.95 AND 1.05),
        'value_range': @count(valor_nse NOT BETWEEN 0 AND 100)
    }
    FROM index_rows
    UNION ALL
    SELECT 'atlas_municipios', MAP {
        'null_key': @count(id_municipio IS NULL),
        'unique': count(*) - count(DISTINCT coalesce(id_municipio, '')),
        'code': count(*) FILTER (WHERE NOT @valid(id_municipio)),
        'value_range': @count(list_min(percents) < 0 OR list_max(percents) > 100)
    }
    FROM bounded
), checks AS (
    SELECT table_name, unnest(map_keys(found)) AS check_name,
           unnest(map_values(found)) AS violations
    FROM counted
)
SELECT *, CASE WHEN violations = 0 THEN 'PASS' WHEN check_name = 'value_range' THEN 'WARN'
               ELSE 'FAIL' END AS status
FROM checks

SELECT ano,
       CASE WHEN upper(unidade_geografica) = 'BRASIL' THEN 'brasil'
            WHEN unidade_geografica
                IN ('Norte', 'Nordeste', 'Sudeste', 'Sul', 'Centro-Oeste', 'Centro Oeste')
            THEN 'regiao'
            ELSE 'uf'
       END AS tipo_geografia,
       unidade_geografica, localizacao, dependencia_administrativa,
       @round1(COLUMNS('^(media_.*)')) AS "\1"
FROM class_size_sheet_rows
WHERE NOT municipal AND NOT negative AND unidade_geografica IS NOT NULL
  AND localizacao IS NOT NULL AND dependencia_administrativa IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ano, unidade_geografica, localizacao, dependencia_administrativa ORDER BY linha
) = 1

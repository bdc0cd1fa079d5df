SELECT * EXCLUDE (linha)
FROM class_size_candidates
QUALIFY row_number() OVER (
    PARTITION BY ano, id_municipio, localizacao, dependencia_administrativa ORDER BY linha
) = 1

SELECT * EXCLUDE (linha)
FROM indicator_rows
WHERE @valid(id_municipio)
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY linha) = 1

SELECT linha, ano, regiao, sigla_uf, id_municipio, nome_municipio, localizacao,
       dependencia_administrativa, @round1(COLUMNS('^(media_.*)')) AS "\1"
FROM class_size_sheet_rows
WHERE municipal AND @valid(id_municipio) AND NOT negative
  AND localizacao IS NOT NULL AND dependencia_administrativa IS NOT NULL
  AND (sigla_uf IS NULL OR regexp_full_match(sigla_uf, '[A-Z]{2}'))

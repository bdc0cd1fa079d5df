SELECT ano, codigo_ente, tipo_ente, nome_ente, sigla_uf,
       @round6(valor_nse) AS valor_nse, @round6(ponderador_nse) AS ponderador_nse
FROM index_rows
WHERE qualifies
QUALIFY row_number() OVER (PARTITION BY ano, codigo_ente ORDER BY linha) = 1

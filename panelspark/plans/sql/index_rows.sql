WITH typed AS (
    SELECT linha, ano, @integer(codigo_ente) AS codigo_ente, @text(nome_ente) AS nome_ente,
           upper(@text(sigla_uf)) AS sigla_uf,
           @number(valor_nse) AS valor_nse, @number(ponderador_nse) AS ponderador_nse
    FROM nse_entes
    WHERE ano IN (2024, 2025)
)
SELECT *,
       CASE WHEN codigo_ente < 100 THEN 'uf' WHEN codigo_ente >= 1000000 THEN 'municipio' END
           AS tipo_ente,
       tipo_ente IS NOT NULL AND regexp_full_match(sigla_uf, '[A-Z]{2}')
           AND coalesce(ponderador_nse, 1) BETWEEN 0.95 AND 1.05 AS qualifies
FROM typed

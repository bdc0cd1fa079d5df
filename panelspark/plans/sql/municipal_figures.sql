WITH figures AS (
    SELECT *, @code(co_localidade) AS id_municipio,
           regexp_extract(no_localidade, '(?s)^(.*) - (.*)$', ['front', 'rest']) AS name
    FROM series_responses_to_bronze
    WHERE co_nivel = 'N6'
)
SELECT entidade, ano, id_municipio,
       CASE WHEN entidade IN ('situacao', 'esgoto') THEN @folded(no_categoria) END AS category,
       CASE WHEN regexp_full_match(upper(@trim(name.rest)), '[A-Z]{2}')
            THEN upper(@trim(name.rest)) END AS sigla_uf,
       CASE WHEN sigla_uf IS NULL THEN no_localidade ELSE @trim(name.front) END AS nome_municipio,
       TRY_CAST(id_municipio[:2] AS BIGINT) AS id_uf,
       vl_medida AS figure
FROM figures
WHERE @valid(id_municipio)
QUALIFY row_number() OVER (
    PARTITION BY entidade, ano, id_municipio, category ORDER BY linha, posicao
) = 1

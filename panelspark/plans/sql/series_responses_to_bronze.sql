WITH responses AS (
    SELECT linha, entidade, ano, from_json(CASE WHEN json_valid(corpo) THEN corpo END, '[{
        "id": "VARCHAR", "variavel": "VARCHAR", "unidade": "VARCHAR", "resultados": [{
            "classificacoes": [
                {"id": "VARCHAR", "nome": "VARCHAR", "categoria": "MAP(VARCHAR, VARCHAR)"}],
            "series": [{
                "localidade": {"id": "VARCHAR", "nome": "VARCHAR", "nivel": {"id": "VARCHAR"}},
                "serie": "MAP(VARCHAR, VARCHAR)"}]}]}]') AS body
    FROM ibge_respostas
), variables AS (
    SELECT linha, entidade, ano, unnest(body) AS v, generate_subscripts(body, 1) AS i
    FROM responses
), results AS (
    SELECT linha, entidade, ano, v.id AS id, v.variavel AS variavel, v.unidade AS unidade, i,
           unnest(v.resultados) AS r, generate_subscripts(v.resultados, 1) AS j
    FROM variables
), elements AS (
    SELECT * EXCLUDE (r), r.classificacoes AS classes,
           unnest(r.series) AS s, generate_subscripts(r.series, 1) AS k
    FROM results
), rejected AS (
    SELECT linha FROM variables WHERE v.id IS NULL OR v.variavel IS NULL OR v.resultados IS NULL
    UNION
    SELECT linha FROM results
    WHERE r.series IS NULL
       OR len([c FOR c IN r.classificacoes IF coalesce(cardinality(c.categoria), 0) <> 1]) > 0
    UNION
    SELECT linha FROM elements WHERE s.localidade IS NULL OR s.serie IS NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY linha ORDER BY i, j, k)::INTEGER AS posicao
    FROM elements ANTI JOIN rejected USING (linha)
)
SELECT linha, posicao, entidade, ano,
       @text(s.localidade.id) AS co_localidade,
       @text(s.localidade.nome) AS no_localidade,
       @text(s.localidade.nivel.id) AS co_nivel,
       @text(id) AS co_variavel,
       @text(variavel) AS no_variavel,
       @text(unidade) AS no_unidade,
       list_aggregate([@text(c.id) FOR c IN classes], 'string_agg', ' | ') AS co_classificacao,
       list_aggregate([@text(c.nome) FOR c IN classes], 'string_agg', ' | ') AS no_classificacao,
       list_aggregate([@text(map_keys(c.categoria)[1]) FOR c IN classes], 'string_agg', ' | ')
           AS co_categoria,
       list_aggregate([@text(map_values(c.categoria)[1]) FOR c IN classes], 'string_agg', ' | ')
           AS no_categoria,
       CASE WHEN @trim(s.serie[ano::VARCHAR]) = '-' THEN 0 ELSE @number(s.serie[ano::VARCHAR]) END
           AS vl_medida
FROM numbered
WHERE map_contains(s.serie, ano::VARCHAR)

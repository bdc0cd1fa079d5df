WITH results AS (
    SELECT * EXCLUDE (linha) FROM state_result_candidates
    QUALIFY row_number() OVER (PARTITION BY ano, id_uf ORDER BY linha) = 1
), sheets AS (
    SELECT ano, sigla_uf, arg_min(percentual_participacao, linha) AS percentual_participacao
    FROM state_goals_silver
    WHERE rede = 'Pública' AND percentual_participacao IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, g.meta, s.percentual_participacao
FROM results r
LEFT JOIN goal_publications_merge g
       ON g.abrangencia = 'uf' AND g.ente = r.sigla_uf AND g.ano = r.ano
LEFT JOIN sheets s ON s.sigla_uf = r.sigla_uf AND s.ano = r.ano

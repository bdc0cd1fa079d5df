WITH results AS (
    SELECT * EXCLUDE (linha) FROM municipal_result_candidates
    QUALIFY row_number() OVER (PARTITION BY ano, id_municipio ORDER BY linha) = 1
), sheets AS (
    SELECT * FROM municipal_goals_silver WHERE rede = 'Municipal'
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_municipio ORDER BY percentual_participacao IS NULL, linha
    ) = 1
)
SELECT r.*, g.meta, s.percentual_participacao, s.nivel_alfabetizacao
FROM results r
LEFT JOIN goal_publications_merge g
       ON g.abrangencia = 'municipio' AND g.ente = r.id_municipio AND g.ano = r.ano
LEFT JOIN sheets s ON s.id_municipio = r.id_municipio AND s.ano = r.ano

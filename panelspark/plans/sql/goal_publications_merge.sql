WITH sheets AS (
    SELECT 'municipio' AS abrangencia, id_municipio AS ente, ano AS ano_publicacao, linha,
           COLUMNS('^meta_')
    FROM municipal_goals_silver
    WHERE rede = 'Municipal' AND @valid(id_municipio)
    UNION ALL
    SELECT abrangencia, sigla_uf, ano, linha, COLUMNS('^meta_')
    FROM state_goals_silver
    WHERE abrangencia = 'uf' AND rede = 'Pública' AND sigla_uf IS NOT NULL
)
SELECT abrangencia, ente, right(goal_year, 4)::INTEGER AS ano, meta, ano_publicacao
FROM sheets UNPIVOT (meta FOR goal_year IN (COLUMNS('^meta_')))
QUALIFY row_number() OVER (
    PARTITION BY abrangencia, ente, goal_year ORDER BY ano_publicacao DESC, linha
) = 1

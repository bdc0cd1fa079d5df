-- Every two context columns, over the municipalities of 2024 and over those of all years.
WITH scoped AS (
    SELECT *, unnest(IF(ano = 2024, ['2024', 'all'], ['all'])) AS years FROM municipal_context_means
), pairs AS (
    SELECT years, a.feature AS feature_a, b.feature AS feature_b, a.x + b.x IS NOT NULL AS complete,
           @mean_rank(PARTITION BY years, a.feature, b.feature, complete ORDER BY a.x) AS rank_a,
           @mean_rank(PARTITION BY years, a.feature, b.feature, complete ORDER BY b.x) AS rank_b
    FROM scoped a JOIN scoped b USING (years, ano, id_municipio)
    WHERE a.feature < b.feature
)
SELECT years, feature_a, feature_b, @count(complete) AS n,
       nullif(corr(rank_a, rank_b) FILTER (WHERE complete), 'NaN') AS rho
FROM pairs
GROUP BY ALL

WITH RECURSIVE features AS (
    SELECT feature, 100 * @count(x IS NULL) / count(*) AS null_pct,
           feature = 'ctx_ibge_populacao_residente'
               OR starts_with(feature, 'ctx_inep_mun_') AND NOT contains(feature, 'nivel')
               AS protected,
           protected OR null_pct <= 10 AS usable,
           list_position([
               'ctx_inep_mun_taxa_alfabetizacao_lag1', 'ctx_ibge_renda_domiciliar_per_capita_media',
               'ctx_atlas_idhm_longevidade', 'ctx_atlas_indice_gini',
               'ctx_atlas_taxa_fora_escola_6a14', 'ctx_atlas_taxa_fora_escola_4a5',
               'ctx_atu_fundamental_anos_iniciais'
           ], feature) AS preference
    FROM context_values
    WHERE ano = 2024
    GROUP BY feature
), links AS (
    SELECT unnest([feature_a, feature_b]) AS member, unnest([feature_b, feature_a]) AS neighbour
    FROM context_spearman_matrix
    WHERE abs(rho) >= 0.9
), reached (origin, member) AS (
    SELECT feature, feature FROM features WHERE usable
    UNION
    SELECT origin, neighbour
    FROM reached JOIN links USING (member) JOIN features ON feature = neighbour AND usable
), linked AS (
    SELECT origin, first(member ORDER BY preference NULLS LAST, null_pct, member) AS representative,
           count(*)::INTEGER AS group_size
    FROM reached JOIN features ON feature = member
    GROUP BY origin
)
SELECT feature, null_pct, representative, group_size,
       CASE WHEN NOT usable THEN 'missing' WHEN protected OR feature = representative THEN 'keep'
            ELSE 'redundant' END AS decision
FROM features LEFT JOIN linked ON origin = feature

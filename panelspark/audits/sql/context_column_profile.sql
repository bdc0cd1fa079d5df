WITH tallies AS (
    SELECT ano, feature, x, count(*) AS n FROM context_values GROUP BY ALL
), profiles AS (
    SELECT ano, feature, split_part(feature, '_', 2) AS source,
           sum(IF(x IS NULL, n, 0))::BIGINT AS "nulls", 100 * "nulls" / sum(n) AS null_pct,
           CASE WHEN null_pct = 0 THEN '0%' WHEN null_pct <= 5 THEN '0-5%'
                WHEN null_pct <= 30 THEN '5-30%' WHEN null_pct <= 99.99 THEN '30-100%'
                ELSE '100%' END AS null_band,
           count(x) AS distinct_values,
           max(n) FILTER (WHERE x IS NOT NULL) / (sum(n) - "nulls") AS modal_share,
           CASE WHEN distinct_values = 0 THEN 'all_null' WHEN distinct_values = 1 THEN 'constant'
                WHEN modal_share >= 0.99 THEN 'quasi_constant' ELSE 'ok' END AS status
    FROM tallies
    GROUP BY ano, feature
)
SELECT *, NOT bool_or(status = 'ok') OVER (PARTITION BY feature) AS flagged_every_year FROM profiles

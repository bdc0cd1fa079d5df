WITH places AS (
    SELECT feature, x::VARCHAR::DECIMAL(30, 6) AS x
    FROM municipal_context_means
    WHERE ano = 2024 AND x IS NOT NULL
), bins AS (
    SELECT feature, min(x) AS low, max(x) AS high, unnest(range(1, 31))::INTEGER AS bin
    FROM places
    GROUP BY feature
)
SELECT b.feature, bin,
       low + (high - low) * (bin - 1) / 30 AS lower_edge,
       low + (high - low) * bin / 30 AS upper_edge,
       count(x) AS municipalities
FROM bins b
LEFT JOIN places p
       ON p.feature = b.feature AND 30 * (x - low) >= (bin - 1) * (high - low)
      AND (bin = 30 OR 30 * (x - low) < bin * (high - low))
GROUP BY ALL

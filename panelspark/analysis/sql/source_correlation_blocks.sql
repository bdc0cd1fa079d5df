SELECT split_part(feature_a, '_', 2) AS source_a, split_part(feature_b, '_', 2) AS source_b,
       count(rho) AS pairs, avg(abs(rho)) AS mean_abs_rho, max(abs(rho)) AS max_abs_rho,
       @count(abs(rho) >= 0.9) AS strong_pairs
FROM context_rank_correlations
WHERE years = 'all'
GROUP BY ALL

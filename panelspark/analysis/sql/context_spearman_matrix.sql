SELECT * EXCLUDE (years) FROM context_rank_correlations WHERE years = '2024'

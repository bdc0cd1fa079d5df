SELECT r.*, meta, taxa_realizada < meta AS below_goal
FROM municipal_rates r LEFT JOIN municipality_results_gold USING (ano, id_municipio)

SELECT own.ano, count(*) AS pairs,
       avg(abs(own.taxa_lag1 - earlier.taxa_realizada)) AS mean_gap,
       max(abs(own.taxa_lag1 - earlier.taxa_realizada)) AS max_gap,
       nullif(corr(own.taxa_lag1, earlier.taxa_realizada), 'NaN') AS correlation
FROM municipality_targets own JOIN municipality_targets earlier USING (id_uf, id_municipio)
WHERE earlier.ano = own.ano - 1 AND own.taxa_lag1 IS NOT NULL
GROUP BY own.ano

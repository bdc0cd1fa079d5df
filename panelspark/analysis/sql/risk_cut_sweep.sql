SELECT ano, cut, count(*) AS municipalities, @count(100 * alfabetizados < cut * alunos) AS at_risk,
       municipalities - at_risk AS not_at_risk, 100 * at_risk / municipalities AS at_risk_pct
FROM (SELECT *, unnest([40, 50, 60, 70]) AS cut FROM municipal_rates)
GROUP BY ano, cut

WITH places AS (
    SELECT *, count(*) OVER yearly AS in_year,
           sum(alfabetizados) OVER yearly / sum(alunos) OVER yearly AS p
    FROM municipal_rates
    WINDOW yearly AS (PARTITION BY ano)
)
SELECT ano,
       CASE WHEN alunos < 20 THEN '<20' WHEN alunos < 50 THEN '20-49' WHEN alunos < 100 THEN '50-99'
            WHEN alunos < 200 THEN '100-199' ELSE '200+' END AS band,
       count(*) AS municipalities, 100 * count(*) / max(in_year) AS share_pct,
       avg(taxa_realizada) AS mean_rate, median(taxa_realizada) AS median_rate,
       min(taxa_realizada) AS min_rate, max(taxa_realizada) AS max_rate,
       stddev_samp(taxa_realizada) AS std_rate, avg(100 * sqrt(p * (1 - p) / alunos)) AS noise_std
FROM places
GROUP BY ALL

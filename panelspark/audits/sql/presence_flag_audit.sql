SELECT feature, 100 * count(x) / count(*) AS present_pct,
       nullif(corr((x IS NOT NULL)::INTEGER, (ano = 2023)::INTEGER), 'NaN') AS r_first_year,
       nullif(corr((x IS NOT NULL)::INTEGER, literate), 'NaN') AS r_label,
       coalesce(abs(r_first_year) >= 0.9, false) AS calendar_proxy
FROM context_values
GROUP BY feature

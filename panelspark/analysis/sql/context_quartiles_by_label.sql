SELECT feature, literate::INTEGER AS label, count(x) AS n, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, median(x) AS median, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum
FROM context_values
GROUP BY ALL

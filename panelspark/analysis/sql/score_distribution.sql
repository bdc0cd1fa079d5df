SELECT ano, dimension, group_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.50) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90, quantile_cont(x, 0.95) AS p95,
       max(x) AS maximum
FROM (SELECT *, label_proficiencia AS x FROM student_groups)
GROUP BY ALL

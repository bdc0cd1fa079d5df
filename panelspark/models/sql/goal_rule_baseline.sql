WITH eligible AS (
    SELECT ano, esforco_pactuado AS score, risco_nao_atingir_meta AS truth,
           count(*) OVER (PARTITION BY ano) AS in_year
    FROM municipality_targets
    WHERE meta <> 0 AND taxa_realizada <> 0
), scored AS (
    SELECT *, avg(truth) OVER (PARTITION BY ano ORDER BY score DESC) AS precision_here,
           @mean_rank(PARTITION BY ano ORDER BY score) AS place
    FROM eligible
    WHERE score IS NOT NULL
)
SELECT ano, count(*) AS n, 100 * n / max(in_year) AS coverage_pct,
       @count(score > 0 AND truth = 1) AS tp, @count(score > 0 AND truth = 0) AS fp,
       @count(score <= 0 AND truth = 0) AS tn, @count(score <= 0 AND truth = 1) AS fn,
       tp / greatest(tp + fn, 1) AS recall, tp / greatest(tp + fp, 1) AS "precision",
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / n AS accuracy,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
       avg(precision_here) FILTER (WHERE truth = 1) AS average_precision,
       (avg(place) FILTER (WHERE truth = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
FROM scored
GROUP BY ano

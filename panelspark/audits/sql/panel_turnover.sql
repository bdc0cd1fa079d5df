WITH places AS (
    SELECT histogram(ano) AS tested FROM students_gold GROUP BY id_municipio
), years AS (
    SELECT DISTINCT ano FROM students_gold
), pairs AS (
    SELECT a.ano AS train_year, b.ano AS test_year, tested[a.ano] AS train, tested[b.ano] AS test
    FROM places, years a JOIN years b ON a.ano <> b.ano
)
SELECT train_year, test_year, count(train + test) AS in_both,
       count(train) - in_both AS only_train, count(test) - in_both AS only_test,
       coalesce(sum(test) FILTER (WHERE train IS NULL), 0)::BIGINT AS unseen_students,
       100 * unseen_students / sum(test) AS unseen_pct
FROM pairs
GROUP BY train_year, test_year

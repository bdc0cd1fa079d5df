WITH scores AS (
    SELECT ano, label_proficiencia::VARCHAR::DECIMAL(30, 12) AS x, label_alfabetizado
    FROM students_gold
), bins AS (
    SELECT ano, min(x) AS low, max(x) AS high, unnest(range(1, 36))::INTEGER AS bin
    FROM scores
    GROUP BY ano
)
SELECT b.ano, bin,
       low + (high - low) * (bin - 1) / 35 AS lower_edge,
       low + (high - low) * bin / 35 AS upper_edge,
       count(x) AS students, @count(label_alfabetizado = 1) AS literate
FROM bins b
LEFT JOIN scores s
       ON s.ano = b.ano AND 35 * (x - low) >= (bin - 1) * (high - low)
      AND (bin = 35 OR 35 * (x - low) < bin * (high - low))
GROUP BY ALL

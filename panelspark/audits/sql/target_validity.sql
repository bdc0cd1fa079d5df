SELECT ano, count(*) AS row_count,
       @count(alfabetizado IS NULL) AS null_labels, @count(proficiencia IS NULL) AS null_scores,
       @count(alfabetizado NOT IN (0, 1)) AS non_binary,
       @count(alfabetizado <> (proficiencia >= 743)::INTEGER) AS divergent,
       @count(presenca = 0 AND proficiencia IS NOT NULL) AS absent_with_score,
       min(proficiencia) AS min_score, max(proficiencia) AS max_score,
       max(proficiencia) FILTER (WHERE alfabetizado = 0) AS max_score_class0,
       min(proficiencia) FILTER (WHERE alfabetizado = 1) AS min_score_class1
FROM students_silver
GROUP BY ano

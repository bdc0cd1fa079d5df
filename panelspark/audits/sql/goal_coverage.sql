SELECT ano, coalesce(id_uf::VARCHAR, 'all') AS state, count(*) AS municipalities,
       @count(meta IS NULL) AS without_goal,
       100 * without_goal / count(*) AS without_goal_pct,
       sum(IF(meta IS NULL, alunos, 0))::BIGINT AS students_without_goal,
       100 * students_without_goal / sum(alunos) AS students_without_goal_pct,
       @count(meta = 0) AS zero_goal, sum(IF(meta = 0, alunos, 0))::BIGINT AS students_zero_goal,
       min(meta) AS min_goal, max(meta) AS max_goal
FROM municipality_targets
GROUP BY ano, ROLLUP (id_uf)

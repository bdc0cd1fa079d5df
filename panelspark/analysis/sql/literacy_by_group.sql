SELECT ano, dimension, group_name, count(*) AS alunos,
       @count(label_alfabetizado = 1) AS alfabetizados,
       @round2(100 * alfabetizados / alunos) AS taxa_alfabetizacao,
       avg(label_proficiencia) AS proficiencia_media,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ano, dimension) AS share_pct,
       greatest(alfabetizados, alunos - alfabetizados)
           / nullif(least(alfabetizados, alunos - alfabetizados), 0) AS imbalance
FROM student_groups
WHERE dimension <> 'label'
GROUP BY ano, dimension, group_name

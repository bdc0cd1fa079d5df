WITH placed AS (
    SELECT *, avg(label_alfabetizado) OVER cell AS cell_share,
           avg(label_proficiencia) OVER cell AS cell_mean
    FROM students_gold
    WINDOW cell AS (PARTITION BY ano, id_municipio, dependencia_administrativa)
)
SELECT ano, count(*) AS students,
       count(DISTINCT (id_municipio, dependencia_administrativa)) AS cells,
       100 * greatest(avg(label_alfabetizado), 1 - avg(label_alfabetizado))
           AS majority_accuracy_pct,
       100 * avg(greatest(cell_share, 1 - cell_share)) AS ceiling_accuracy_pct,
       ceiling_accuracy_pct - majority_accuracy_pct AS gain_points,
       1 - avg((label_proficiencia - cell_mean) ** 2) / nullif(var_pop(label_proficiencia), 0)
           AS ceiling_r2
FROM placed
GROUP BY ano

-- One row per student and context column.
SELECT *
FROM (
    SELECT ano, id_uf, id_municipio, id_aluno, dependencia_administrativa,
           label_proficiencia AS score, label_alfabetizado AS literate,
           COLUMNS('^(ctx_.*)')::DOUBLE AS "\1"
    FROM analytic_base
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^ctx_')))

WITH cells AS (
    SELECT column_name, cell, @text(cell) AS as_text,
           CASE WHEN column_name = 'nu_ano_avaliacao' OR starts_with(column_name, 'in_') THEN 'int'
                WHEN starts_with(column_name, 'vl_') THEN 'double'
                ELSE 'string' END AS declared_type,
           CASE declared_type WHEN 'int' THEN @integer(cell) IS NOT NULL
                WHEN 'double' THEN @number(cell) IS NOT NULL
                ELSE as_text IS NOT NULL END AS converts
    FROM ts_aluno UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (linha, enviado_em, arquivo)))
    )
)
SELECT column_name, declared_type,
       @count(cell IS NULL) AS null_cells,
       @count(cell IS NOT NULL AND as_text IS NULL) AS blank_cells,
       @count(as_text IS NOT NULL AND NOT converts) AS failed_cells,
       @count(converts) AS valid_cells,
       @count(converts AND as_text <> cell) AS trimmed_cells
FROM cells
GROUP BY ALL

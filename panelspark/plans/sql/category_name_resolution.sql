WITH declarations (entidade, declared) AS (
    VALUES ('situacao', 'Total'), ('situacao', 'Urbana'), ('situacao', 'Rural'),
           ('esgoto', 'Total'),
           ('esgoto', 'Rede geral, rede pluvial ou fossa ligada à rede'),
           ('esgoto', 'Rede geral ou pluvial'),
           ('esgoto', 'Fossa séptica ou fossa filtro ligada à rede'),
           ('esgoto', 'Não tinham banheiro nem sanitário')
)
SELECT linha, entidade, declared,
       CASE WHEN @folded(no_categoria) = @folded(declared) THEN 'exact'
            WHEN starts_with(@folded(no_categoria), @folded(declared)) THEN 'prefix'
            ELSE 'none'
       END AS match_type,
       CASE WHEN match_type <> 'none' THEN co_categoria END AS co_categoria,
       CASE WHEN match_type <> 'none' THEN no_categoria END AS no_categoria
FROM series_responses_to_bronze JOIN declarations USING (entidade)
QUALIFY row_number() OVER (
    PARTITION BY linha, declared ORDER BY match_type = 'none', match_type, posicao
) = 1

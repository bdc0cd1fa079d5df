WITH gaps AS (
    SELECT unnest(['situation', 'sewage', 'income']) AS check_name,
           unnest([
               pop_urbana_censo + pop_rural_censo - pop_total_censo,
               dom_rede_geral_censo + dom_fossa_ligada_censo - dom_esgoto_adequado_censo,
               renda_domiciliar_per_capita_media - renda_domiciliar_per_capita_mediana
           ]) AS gap
    FROM census_structure_silver
), judged AS (
    SELECT *, IF(check_name = 'income', gap < 0, gap <> 0) AS offends FROM gaps
)
SELECT check_name, count(gap) AS comparable, @count(gap IS NULL) AS not_comparable,
       @count(offends) AS violations, max(abs(gap)) FILTER (WHERE offends) AS largest_gap,
       CASE WHEN comparable = 0 OR check_name <> 'income' AND violations > 0 THEN 'WARN'
            WHEN 10 * violations > comparable THEN 'ERROR' ELSE 'OK' END AS status
FROM judged
GROUP BY check_name

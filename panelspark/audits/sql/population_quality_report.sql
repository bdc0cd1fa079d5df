WITH rows_in_year AS (
    SELECT *, count(*) OVER yearly AS places, sum(coalesce(area_km2, 0)) OVER yearly AS total_area,
           avg((populacao_residente IS NULL)::INTEGER) OVER yearly AS missing_share,
           [pct_populacao_rural, pct_esgoto_adequado] AS shares,
           [renda_domiciliar_per_capita_mediana, renda_domiciliar_per_capita_media] AS incomes
    FROM population_gold
    WINDOW yearly AS (PARTITION BY ano)
), checks AS (
    SELECT unnest([
        ('min_count', true, (count(*) < 15000)::BIGINT),
        ('population_not_positive', true, @count(populacao_residente <= 0)),
        ('area_not_positive', true, @count(area_km2 <= 0)),
        ('population_imputed', true, @count(ano = 2023 AND populacao_residente IS NOT NULL)),
        ('population_missing', true,
            @count(ano > 2023 AND populacao_residente IS NULL AND missing_share > 0.01)),
        ('area_missing', true,
            IF(100 * @count(area_km2 IS NULL) > count(*), @count(area_km2 IS NULL), 0)),
        ('census_missing', true,
            IF(100 * @count(list_count(shares) < 2) > count(*), @count(list_count(shares) < 2), 0)),
        ('share_range', true, @count(list_min(shares) < 0 OR list_max(shares) > 1)),
        ('population_range', false, @count(populacao_residente NOT BETWEEN 1 AND 20000000)),
        ('area_range', false, @count(area_km2 NOT BETWEEN 0.1 AND 200000)),
        ('income_range', false, @count(list_min(incomes) < 1 OR list_max(incomes) > 20000)),
        ('area_total', false, @count(abs(total_area - 8510418) > 0.02 * 8510418)),
        ('coverage', false, @count(places < 5500))
    ]::STRUCT(check_name VARCHAR, critical BOOLEAN, violations BIGINT)[], recursive := true)
    FROM rows_in_year
)
SELECT *, CASE WHEN violations = 0 THEN 'PASS' WHEN critical THEN 'FAIL' ELSE 'WARN' END AS status
FROM checks

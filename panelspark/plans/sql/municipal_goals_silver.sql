SELECT linha,
       @integer(m.ano)::INTEGER AS ano,
       @code(co_municipio) AS id_municipio,
       @title(no_tp_rede) AS rede,
       CASE @integer(m.ano)
           WHEN 2023 THEN @number(pc_aluno_alfabetizado)
           WHEN 2024 THEN @number(pc_aluno_alfabetizado_2024)
           ELSE @number(pc_aluno_alfabetizado_2025)
       END AS taxa_alfabetizacao,
       coalesce(@integer(niveis_alfabetizacao_2023), @integer(co_nivel_alfabetizacao))
           AS nivel_alfabetizacao,
       @number(pc_avaliados_lp) AS percentual_participacao,
       @number(COLUMNS('meta_final_(.*)')) AS "meta_alfabetizacao_\1"
FROM metas_municipios m
WHERE @integer(m.ano) BETWEEN 2023 AND 2025 AND id_municipio IS NOT NULL

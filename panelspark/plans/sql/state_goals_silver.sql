SELECT linha,
       @integer(m.ano)::INTEGER AS ano,
       CASE WHEN @text(nome_uf) = 'Brasil' THEN 'brasil' ELSE 'uf' END AS abrangencia,
       CASE WHEN abrangencia = 'uf' THEN @text(sigla_uf) END AS sigla_uf,
       @title(rede) AS rede,
       CASE @integer(m.ano)
           WHEN 2023 THEN @number(pc_aluno_alfabetizado)
           WHEN 2024 THEN @number(pc_aluno_alfabetizado_2024)
           ELSE @number(pc_aluno_alfabetizado_2025)
       END AS taxa_alfabetizacao,
       @number(pc_avaliados_lp) AS percentual_participacao,
       CASE WHEN starts_with(@text(COLUMNS('meta_final_(.*)')), '>') THEN 80
            WHEN regexp_full_match(@text(COLUMNS('meta_final_(.*)')), '[0-9]+([.][0-9]+)?')
            THEN @number(COLUMNS('meta_final_(.*)'))
       END AS "meta_alfabetizacao_\1"
FROM metas_ufs m
WHERE @integer(m.ano) BETWEEN 2023 AND 2025 AND @text(nome_uf) IS NOT NULL

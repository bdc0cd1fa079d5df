WITH sheets AS (
    SELECT true AS municipal, * FROM atu_municipios
    UNION ALL BY NAME
    SELECT false AS municipal, * FROM atu_ufs
), typed AS (
    SELECT municipal, linha,
           TRY_CAST(@integer(nu_ano_censo) AS INTEGER) AS ano,
           @text(unidgeo) AS unidade_geografica,
           @text(no_regiao) AS regiao,
           upper(@text(sg_uf)) AS sigla_uf,
           @code(co_municipio) AS id_municipio,
           @text(no_municipio) AS nome_municipio,
           @title(no_categoria) AS localizacao,
           @title(no_dependencia) AS dependencia_administrativa,
           @number(ed_inf_cat_0) AS media_educacao_infantil,
           @number(cre_cat_0) AS media_creche,
           @number(pre_cat_0) AS media_pre_escola,
           @number(fun_cat_0) AS media_fundamental,
           @number(fun_ai_cat_0) AS media_fundamental_anos_iniciais,
           @number(fun_af_cat_0) AS media_fundamental_anos_finais,
           @number(COLUMNS('fun_0(.)_cat_0')) AS "media_fundamental_\1_ano",
           @number(mult_eta_cat_0) AS media_multietapa,
           @number(med_cat_0) AS media_medio,
           @number(COLUMNS('med_0(.)_cat_0')) AS "media_medio_\1_serie",
           @number(med_ns_cat_0) AS media_medio_nao_seriado
    FROM sheets
)
SELECT *, coalesce(least(*COLUMNS('^media_')) < 0, false) AS negative
FROM typed
WHERE ano BETWEEN 2023 AND 2025

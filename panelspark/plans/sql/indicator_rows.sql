WITH typed AS (
    SELECT linha, @code(codmun7) AS id_municipio, @title(municipio) AS nome_municipio,
           @comma_number(COLUMNS(* EXCLUDE (linha, ano, codmun7, municipio)))
    FROM atlas_municipios
    WHERE @integer(ano) = 2010
)
SELECT linha, 2010 AS ano, id_municipio, nome_municipio,
       idhm,
       idhm_e AS idhm_educacao,
       idhm_r AS idhm_renda,
       idhm_l AS idhm_longevidade,
       t_analf11a14 AS taxa_analfabetismo_11a14,
       t_analf15a17 AS taxa_analfabetismo_15a17,
       t_analf15m AS taxa_analfabetismo_15mais,
       t_freq6a14 AS taxa_frequencia_6a14,
       t_freq4a5 AS taxa_frequencia_4a5,
       t_freq0a3 AS taxa_frequencia_0a3,
       e_anosestudo AS expectativa_anos_estudo,
       t_fundin_todos AS taxa_fundamental_incompleto,
       rdpc AS renda_per_capita,
       gini AS indice_gini,
       theil AS indice_theil,
       r1040 AS razao_10_ricos_40_pobres,
       pmpob AS percentual_pobres,
       pind AS percentual_extremamente_pobres,
       ppob AS percentual_vulneraveis_pobreza,
       pmpobcri AS percentual_pobres_criancas,
       pindcri AS percentual_extremamente_pobres_criancas,
       ppobcri AS percentual_vulneraveis_pobreza_criancas,
       mort1 AS mortalidade_ate_1_ano,
       mort5 AS mortalidade_ate_5_anos,
       t_ativ1014 AS taxa_trabalho_infantil_10a14,
       t_m10a14cf AS taxa_maes_10a14,
       t_mulchefefif014 AS taxa_maes_chefes_familia,
       t_fora4a5 AS taxa_fora_escola_4a5,
       t_fora6a14 AS taxa_fora_escola_6a14,
       t_flfund AS taxa_frequencia_liquida_fundamental,
       t_fundin_todos_mmeio AS taxa_domicilios_vulneraveis_sem_fundamental,
       t_crifundin_todos AS taxa_criancas_em_domicilios_sem_fundamental,
       t_agua AS percentual_domicilios_agua,
       t_luz AS percentual_domicilios_energia,
       t_dens AS taxa_densidade_domiciliar
FROM typed

"""Test jobs and their quality checks against hand-computed values for a small synthetic country."""

from dataclasses import replace
from math import sqrt
from pathlib import Path

import pytest

from panelspark.errors import DataQualityError
from panelspark.plans import panel, population
from tests.deliveries import make_student_record, write_students
from tests.small_country import A, B, C, D, write_country

IDHM_FILTER = "feature = 'ctx_atlas_idhm'"
RATE_LAG_COLUMN = "ctx_inep_mun_taxa_alfabetizacao_lag1"
EDGE_CASE_STUDENTS_FILTER = (
    "ano = 2024 AND id_aluno IN ('31-0', '31-x', '31-y', '31-z')"
)
ONE_THIRD_PERCENT = 100 / 3

# Job name -> (row filter, selected columns, expected rows).
RAW_INPUT_CASES = {
    "students_silver": (
        EDGE_CASE_STUDENTS_FILTER,
        "id_aluno alfabetizado proficiencia",
        [("31-0", 0, 700), ("31-0", 1, 800), ("31-x", None, None), ("31-y", 0, 743)],
    ),
    "students_gold": (
        EDGE_CASE_STUDENTS_FILTER,
        "id_aluno label_proficiencia",
        [("31-0", 800)],
    ),
    "municipal_goals_silver": (
        f"id_municipio = '{A}'",
        "linha rede nivel_alfabetizacao meta_alfabetizacao_2025",
        [
            (1, "Municipal", 5, None),
            (2, "Municipal", 2, None),
            (6, "Municipal", 0, 80.5),
        ],
    ),
    "state_goals_silver": (
        "true",
        "abrangencia sigla_uf meta_alfabetizacao_2024 meta_alfabetizacao_2025",
        [("brasil", None, 60, None), ("uf", "MG", 80, None), ("uf", "ba", 40.5, None)],
    ),
    "goal_publications_merge": (
        "abrangencia = 'municipio'",
        "ano ente meta ano_publicacao",
        [
            (2024, C, 45, 2023),
            (2024, A, 50, 2024),
            (2024, B, 60, 2023),
            (2025, A, 80.5, 2023),
            (2025, B, 0, 2024),
        ],
    ),
    "municipality_results_gold": (
        "ano = 2024",
        "id_municipio taxa_alfabetizacao meta percentual_participacao nivel_alfabetizacao",
        [(C, 40, 45, 79.9, None), (A, 55, 50, 95, 2), (B, 60, 60, 80, None)],
    ),
    "state_results_gold": (
        "ano < 2025",
        "ano id_uf taxa_alfabetizacao meta percentual_participacao",
        [
            (2023, 31, 45, None, 90),
            (2024, 29, 35, None, None),
            (2024, 31, 55, 80, None),
        ],
    ),
    "census_structure_silver": (
        "id_uf = 31",
        "nome_municipio sigla_uf pop_urbana_censo pct_populacao_rural pct_esgoto_adequado",
        [(f"Vila - {A}", "MG", 75, 0.25, 0.5), (f"Vila - {B}", "MG", 9, 0, None)],
    ),
    "population_gold": (
        f"id_municipio <> '{B}' AND ano < 2025",
        "ano id_municipio populacao_residente area_km2",
        [
            (2023, C, None, 1),
            (2023, A, None, 10),
            (2024, C, 4999, 1),
            (2024, D, 1000, None),
            (2024, A, 5000, 10),
        ],
    ),
    "population_guarded_run": (
        "status <> 'OK'",
        "guard subject findings status published published_rows",
        [
            ("identity", "income", 1, "ERROR", True, 11),
            ("identity", "situation", 1, "WARN", True, 11),
            ("no_area", "populacao", 1, "WARN", True, 11),
            ("responses", "populacao", 1, "WARN", True, 11),
        ],
    ),
    "category_name_resolution": (
        "declared IN ('Urbana', 'Rural')",
        "linha declared match_type no_categoria",
        [
            (7, "Rural", "exact", "Rural"),
            (7, "Urbana", "exact", "URBANA"),
            (8, "Rural", "prefix", "Rural remota"),
            (8, "Urbana", "none", None),
        ],
    ),
    "class_size_municipal_gold": (
        "true",
        "ano id_municipio media_fundamental",
        [
            (2023, A, 0),
            (2024, C, 20),
            (2024, A, 22.2),
            (2024, B, 22.4),
            (2025, A, None),
        ],
    ),
    "class_size_regional_gold": (
        "true",
        "unidade_geografica tipo_geografia",
        [("BRASIL", "brasil"), ("Centro Oeste", "regiao"), ("norte", "uf")],
    ),
    "socioeconomic_index_gold": (
        "true",
        "codigo_ente tipo_ente sigla_uf valor_nse",
        [(31, "uf", "MG", 50), (99, "uf", "ZZ", 0), (int(A), "municipio", "MG", 100)],
    ),
    "development_indicators_gold": (
        "true",
        "id_municipio idhm indice_gini nome_municipio",
        [(C, 0.6, None, None), (A, 0.7, 0.5, "São José-D'Oeste"), (B, 0.8, 0.4, None)],
    ),
    "student_quality_report": (
        "status <> 'PASS'",
        "check_name violations status score",
        [("label_cut", 1, "FAIL", 83.3), ("unique", 1, "FAIL", 83.3)],
    ),
    "context_quality_report": (
        "status <> 'PASS'",
        "table_name check_name violations",
        [
            ("atu_municipios", "negative", 1),
            ("atu_municipios", "unique", 2),
            ("nse_entes", "code", 1),
            ("nse_entes", "weight_range", 1),
        ],
    ),
    "cell_coercion_report": (
        "column_name IN ('nu_ano_avaliacao', 'vl_proficiencia_lp')",
        "null_cells blank_cells failed_cells valid_cells trimmed_cells",
        [(0, 0, 1, 56, 0), (0, 1, 0, 56, 1)],
    ),
    "delivery_year_coherence": (
        "true",
        "folder row_count null_years foreign_rows coherent",
        [("2023", 2, 0, 0, True), ("2024", 33, 0, 0, True), ("2025", 22, 1, 1, False)],
    ),
    "census_identity_checks": (
        "true",
        "check_name comparable violations largest_gap status",
        [
            ("income", 2, 1, 100, "ERROR"),
            ("sewage", 1, 0, None, "OK"),
            ("situation", 2, 1, 1, "WARN"),
        ],
    ),
}


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    return write_country(tmp_path_factory.mktemp("country"))


def test_model_matrix_raises_when_test_year_is_missing(spark, country, tmp_path):
    raw_dir = write_students(tmp_path / "raw", [make_student_record("1")])
    for table_path in Path(country).glob("*.parquet"):
        if table_path.stem != "ts_aluno":
            Path(raw_dir, table_path.name).symlink_to(table_path)
    with pytest.raises(DataQualityError, match="model_matrix"):
        panel.model_matrix(spark, raw_dir, tmp_path / "out")

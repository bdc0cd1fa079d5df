"""Pipeline from raw student records to one row per tested student and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import LITERACY_THRESHOLD, TESTED_NETWORKS, YEARS
from panelspark.functions.cells import integer, municipality_code, number, text
from panelspark.functions.expressions import to_aliased_columns, is_in, state_of
from panelspark.operators.quality import (
    covers_years,
    in_range,
    primary_key,
    not_null,
    rule,
)
from panelspark.plans.layers import (
    CODE_CHECK,
    VALID_YEAR_RULE,
    VALID_CODE_RULE,
    Run,
    TablePipeline,
)
from panelspark.sources.raw import SEQUENCE, RawTable

# Schema of a student file, as declared by its publisher.
DECLARED_CELLS = {
    "nu_ano_avaliacao": integer,
    "co_uf": text,
    "sg_uf": text,
    "id_aluno": text,
    "tp_serie": text,
    "id_escola": text,
    "tp_dependencia": text,
    "co_municipio": text,
    "no_municipio": text,
    "in_presenca_lp": integer,
    "in_preenchimento_lp": integer,
    "co_caderno_lp": text,
    "vl_peso_aluno_lp": number,
    "vl_proficiencia_lp": number,
    "in_alfabetizado": integer,
}
NUMERIC_CODES = ("co_uf", "tp_serie", "tp_dependencia", "co_caderno_lp")
SCORE_RANGE = (0, 1500)
ABSENT_WITH_SCORE = "in_presenca_lp = 0 AND vl_proficiencia_lp IS NOT NULL"

RECORDS = RawTable(
    "ts_aluno",
    year="nu_ano_avaliacao",
    cells={**DECLARED_CELLS, **dict.fromkeys(NUMERIC_CODES, integer)},
    lineage=(SEQUENCE, "enviado_em", "arquivo"),
)

_TESTED_NETWORK = is_in("dependencia_administrativa", TESTED_NETWORKS)


def label_conflict(label_column: str, score_column: str) -> str:
    """Build a SQL predicate that is true when the literacy label contradicts the score.

    The label should be 1 exactly when the score is at or above the literacy threshold. The
    predicate is null if either input is null.
    """
    return f"({label_column} = 1) <> ({score_column} >= {LITERACY_THRESHOLD})"


def gold_columns(students: DataFrame, *keep: str) -> DataFrame:
    """Select the identifiers, school network, both labels and any ``keep`` columns.

    A null state ID is derived from the municipality code.
    """
    return students.select(
        "ano",
        *to_aliased_columns(id_uf=f"coalesce(id_uf, {state_of()})"),
        "id_municipio",
        "id_escola",
        "id_aluno",
        "dependencia_administrativa",
        *to_aliased_columns(
            label_proficiencia="proficiencia", label_alfabetizado="alfabetizado"
        ),
        *keep,
    )


_SHARED_CHECKS = (
    *covers_years(YEARS),
    *primary_key("ano", "id_aluno"),
    not_null("id_municipio", guards_key=True),
    CODE_CHECK,
    rule("network", f"NOT {_TESTED_NETWORK}"),
    not_null("id_escola", critical=False),
)

STUDENTS = TablePipeline(
    "aluno",
    RECORDS,
    columns={
        "id_uf": "co_uf",
        "id_municipio": municipality_code("co_municipio"),
        "id_escola": "id_escola",
        "id_aluno": "id_aluno",
        "caderno": "co_caderno_lp",
        "serie": "tp_serie",
        "dependencia_administrativa": "tp_dependencia",
        "presenca": "in_presenca_lp",
        "preenchimento_caderno": "in_preenchimento_lp",
        # The source labels absent students 0, which would count them as not literate.
        "alfabetizado": "IF(vl_proficiencia_lp IS NULL, NULL, in_alfabetizado)",
        "proficiencia": "vl_proficiencia_lp",
        "peso_aluno": "vl_peso_aluno_lp",
    },
    silver_rules={
        **VALID_YEAR_RULE,
        "missing_id": "id_aluno IS NOT NULL",
        "missing_code": "id_municipio IS NOT NULL",
        "other_network": _TESTED_NETWORK,
    },
    gold_rules={
        **VALID_CODE_RULE,
        "missing_score": "proficiencia IS NOT NULL",
        "label_contradicts_score": f"alfabetizado = int(proficiencia >= {LITERACY_THRESHOLD})",
    },
    # Put the ID first because Spark uses a cheap prefix comparison on the first sort column.
    key=("id_aluno", "ano"),
    finish=gold_columns,
    silver_only=("caderno", "serie", "presenca", "preenchimento_caderno", "peso_aluno"),
    silver_checks=(
        *_SHARED_CHECKS,
        rule("label_cut", label_conflict("alfabetizado", "proficiencia")),
        not_null("id_uf", critical=False),
        in_range("proficiencia", *SCORE_RANGE),
    ),
    gold_checks=(
        *_SHARED_CHECKS,
        not_null("id_uf", guards_key=True),
        not_null("label_proficiencia"),
        rule("label_binary", "(label_alfabetizado IN (0, 1)) IS NOT TRUE"),
        rule("label_cut", label_conflict("label_alfabetizado", "label_proficiencia")),
        in_range("label_proficiencia", *SCORE_RANGE),
    ),
)


def students_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write conformed public-school records to the silver layer.

    Duplicates and invalid values are retained so that quality checks can detect them.
    """
    silver_df = STUDENTS.silver(RECORDS.bronze(spark, data_dir, every_cell=True))
    return Run(spark, data_dir, output_dir).write("silver", STUDENTS.name, silver_df)


def students_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one validated row per tested student and year, with the score and its label.

    Records need a valid municipality code and a label consistent with the score. Deduplication
    keeps the first valid record delivered per student and year. Invalid and duplicate records are
    quarantined with a rejection reason.
    """
    return Run(spark, data_dir, output_dir).refine(STUDENTS)

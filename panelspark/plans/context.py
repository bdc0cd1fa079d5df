"""Joins that enrich students with context features from the gold tables.

No source has student-level attributes: all 76 context columns are determined by the student's
*cell*, i.e. year, state, municipality and network. Jobs therefore aggregate students by cell before
joining the context. This avoids widening the large table and prevents join skew, since even a
municipality with a third of all students reduces to a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import MUNICIPALITY_YEAR_KEYS, NETWORKS, TESTED_NETWORKS, YEARS
from panelspark.functions.expressions import label, to_aliased_columns, is_in
from panelspark.operators.joins import Lookup, broadcast_if_small, enrich, lagged_lookup
from panelspark.plans import population
from panelspark.plans.class_sizes import MUNICIPAL_CLASS_SIZES, STAGES
from panelspark.plans.development import DEVELOPMENT_INDICATORS, INDICATORS
from panelspark.plans.results import load_municipal_results, load_state_results
from panelspark.plans.socioeconomic import SOCIOECONOMIC_INDEX
from panelspark.plans.students import STUDENTS
from panelspark.session import checkpoint, run_concurrently, map_concurrently
from panelspark.sources.warehouse import Warehouse

NETWORK = "dependencia_administrativa"
CELL_KEY = (*MUNICIPALITY_YEAR_KEYS, NETWORK)
LAG_SUFFIX = "_lag1"

# Assessment outcomes. Values from the student's own year would leak the target.
OUTCOMES = ("taxa_alfabetizacao", "media_portugues", "percentual_participacao")


@dataclass(frozen=True)
class ContextJoin:
    """Specification of a many-to-one join from students to a gold table.

    ``key`` maps each student join key to a SQL expression over the gold rows matching ``selection``.
    ``lagged`` columns come from exactly one year earlier, ``current`` columns from the same year.
    """

    name: str
    load: Callable[[SparkSession, str], DataFrame]
    key: Mapping[str, str]
    current: Mapping[str, str]
    lagged: Mapping[str, str] = field(default_factory=dict)
    selection: str = "true"

    @property
    def columns(self) -> list[str]:
        """Names of the context columns added by this join."""
        return [*self.lagged, *self.current]

    def lookup(self, gold_df: DataFrame, wanted: Collection[str]) -> Lookup:
        """Build a lookup of the ``wanted`` context columns on the student join keys."""
        current = {
            name: column for name, column in self.current.items() if name in wanted
        }
        filtered_df = gold_df.filter(self.selection)
        if not self.lagged:
            return Lookup(
                filtered_df.select(*to_aliased_columns(**self.key, **current)),
                tuple(self.key),
            )
        lagged = {
            name: column for name, column in self.lagged.items() if name in wanted
        }
        return lagged_lookup(filtered_df, *self.key, lagged, current)


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


def _build_index_context(entity_type: str, join_keys: Mapping[str, str]) -> ContextJoin:
    return ContextJoin(
        f"fundeb_{entity_type}",
        SOCIOECONOMIC_INDEX.load,
        key={"ano": "ano", **join_keys},
        current={
            f"ctx_fundeb_nse_{entity_type}": "valor_nse",
            f"ctx_fundeb_ponderador_nse_{entity_type}": "ponderador_nse",
        },
        selection=f"tipo_ente = '{entity_type}'",
    )


def _build_results_context(
    name: str, loader: Callable, location_key: str, outcomes: Sequence[str]
) -> ContextJoin:
    """Build a join that lags the outcomes but not the goal, which is set before the assessment."""
    return ContextJoin(
        name,
        loader,
        key=_identity_mapping("ano", location_key),
        lagged={f"ctx_{name}_{column}{LAG_SUFFIX}": column for column in outcomes},
        current={f"ctx_{name}_meta": "meta"},
    )


_NETWORK_CODES = {NETWORKS[code]: code for code in TESTED_NETWORKS}

CLASS_SIZE = ContextJoin(
    "atu",
    MUNICIPAL_CLASS_SIZES.load,
    key={
        **_identity_mapping("ano", "id_municipio"),
        NETWORK: f"bigint({label(NETWORK, _NETWORK_CODES)})",
    },
    current={f"ctx_atu_{stage}": f"media_{stage}" for stage in STAGES.values()},
    selection=f"localizacao = 'Total' AND {is_in(NETWORK, _NETWORK_CODES)}",
)
DEVELOPMENT = ContextJoin(
    "atlas",
    DEVELOPMENT_INDICATORS.load,
    key=_identity_mapping("id_municipio"),
    current={f"ctx_atlas_{name}": name for name in INDICATORS.values()},
)
MUNICIPAL_INDEX = _build_index_context(
    "municipio", {"id_municipio": "string(codigo_ente)"}
)
STATE_INDEX = _build_index_context("uf", {"id_uf": "codigo_ente"})
POPULATION = ContextJoin(
    "ibge",
    population.load_population,
    key=_identity_mapping("ano", "id_municipio"),
    current={f"ctx_ibge_{name}": name for name in population.MEASURES},
)
MUNICIPAL_HISTORY = _build_results_context(
    "inep_mun",
    load_municipal_results,
    "id_municipio",
    (*OUTCOMES, "nivel_alfabetizacao"),
)
STATE_HISTORY = _build_results_context("inep_uf", load_state_results, "id_uf", OUTCOMES)

CONTEXTS = (
    CLASS_SIZE,
    DEVELOPMENT,
    MUNICIPAL_INDEX,
    STATE_INDEX,
    POPULATION,
    MUNICIPAL_HISTORY,
    STATE_HISTORY,
)
FEATURES = tuple(sorted(name for context in CONTEXTS for name in context.columns))


def feature_source(feature_col: str = "feature") -> str:
    """Return a SQL expression that extracts the source (the token after 'ctx_') from a feature name."""
    return f"split_part({feature_col}, '_', 2)"


def student_cells(students_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count students (``alunos``) and literate students (``alfabetizados``) per cell."""
    return students_df.groupBy(*CELL_KEY, *extra_group_cols).agg(
        *to_aliased_columns(alunos="count(*)", alfabetizados="sum(label_alfabetizado)")
    )


def load_students(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Load the gold student records for the given years."""
    students_df = STUDENTS.load(spark, data_dir)
    return (
        students_df
        if tuple(years) == YEARS
        else students_df.filter(is_in("ano", years))
    )


def load_materialised_students(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    without: Sequence[str] = (),
) -> DataFrame:
    """Load the gold student records for reuse, checkpointing them unless already published."""
    students_df = load_students(spark, data_dir, years).drop(*without)
    is_published = Warehouse(spark, data_dir).table("gold", STUDENTS.name).exists()
    return students_df if is_published else checkpoint(students_df)


def load_lookups(
    spark: SparkSession,
    data_dir: str,
    features: Collection[str] = FEATURES,
    years: Sequence[int] = YEARS,
) -> list[Lookup]:
    """Load and checkpoint the lookups that provide ``features``. Other sources are not read."""

    def load_lookup(context: ContextJoin) -> Lookup:
        lookup = context.lookup(context.load(spark, data_dir), features)
        lookup_df = (
            lookup.rows.filter(is_in("ano", years))
            if "ano" in lookup.key
            else lookup.rows
        )
        return Lookup(broadcast_if_small(checkpoint(lookup_df)), lookup.key)

    return map_concurrently(
        load_lookup, (c for c in CONTEXTS if set(c.columns) & set(features))
    )


def load_cells_and_lookups(
    spark: SparkSession, data_dir: str, features: Collection[str], years: Sequence[int]
) -> tuple[DataFrame, list[Lookup]]:
    """Load the student cells and their lookups concurrently, without joining them."""
    cells_df, lookups = run_concurrently(
        lambda: checkpoint(student_cells(load_students(spark, data_dir, years))),
        lambda: load_lookups(spark, data_dir, features, years),
    )
    return cells_df, lookups


def load_cells(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    features: Collection[str] = FEATURES,
) -> DataFrame:
    """Load the aggregated analytic base: one row per cell, with counts and context features."""
    return enrich(*load_cells_and_lookups(spark, data_dir, features, years))


def load_students_and_cells(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    without: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return materialised students, minus the ``without`` columns, and checkpointed, enriched cells."""
    students_df, lookups = run_concurrently(
        lambda: load_materialised_students(spark, data_dir, years, without),
        lambda: load_lookups(spark, data_dir, FEATURES, years),
    )
    return students_df, checkpoint(enrich(student_cells(students_df), lookups))

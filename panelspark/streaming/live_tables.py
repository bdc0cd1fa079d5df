"""Tables updated incrementally from the stream of student records.

No job uses a watermark: schools resend records months later, and late data must not be dropped.
Each job stops once all available input is processed and resumes if rerun on the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.domain import MUNICIPALITY_YEAR_KEYS
from panelspark.functions.expressions import to_aliased_columns
from panelspark.operators.joins import (
    Lookup,
    broadcast_if_small,
    enrich,
    skew_aware_join,
)
from panelspark.operators.keys import require_unique
from panelspark.plans import context
from panelspark.plans.panel import RATE
from panelspark.plans.students import RECORDS, STUDENTS, gold_columns
from panelspark.session import checkpoint, run_concurrently, map_concurrently
from panelspark.sources.raw import SEQUENCE
from panelspark.sources.warehouse import Table, Warehouse
from panelspark.streaming.arrivals import BYTES_PER_BATCH, read_student_stream, catch_up
from panelspark.streaming.upserts import (
    UpsertChanges,
    apply_upsert_changes,
    compute_upsert_changes,
)

HISTORIES = (context.MUNICIPAL_HISTORY, context.STATE_HISTORY)
HISTORY_FEATURES = [
    name for join in HISTORIES for name in join.columns if "nivel" not in name
]
GOAL = "ctx_inep_mun_meta"


def _to_valid_students(records: DataFrame) -> DataFrame:
    return gold_columns(
        STUDENTS.candidates(STUDENTS.silver(RECORDS.typed(records))), SEQUENCE
    )


def stream_students_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert into the gold student table, handling duplicates, resubmissions and late data."""
    warehouse = Warehouse(spark, output_dir)
    name = "aluno_corrente"
    students = warehouse.table("gold", name, "ano")
    quarantine = warehouse.table("quarantine", name)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        apply_upsert_changes(
            students,
            compute_upsert_changes(students, batch_df, STUDENTS.key),
            STUDENTS.key,
            batch,
        )

    records = read_student_stream(warehouse, data_dir, bytes_per_batch)
    invalid_records = warehouse.stamp(
        STUDENTS.unfit(RECORDS.typed(records, every_cell=True))
    )
    run_concurrently(
        lambda: catch_up(warehouse, name, _to_valid_students(records), write_batch),
        lambda: catch_up(
            warehouse, f"{name}_quarantine", invalid_records, quarantine.append
        ),
    )
    return students.read()


def stream_lagged_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Enrich each incoming record exactly once with prior-year results and current-year goals."""
    warehouse = Warehouse(spark, output_dir)
    name = "aluno_enriquecido"
    enriched = warehouse.table("gold", name, "ano")

    def load_validated_lookup(join: context.ContextJoin) -> Lookup:
        results = checkpoint(join.load(spark, data_dir))
        require_unique(results, list(join.key), join.name)
        lookup = join.lookup(results, HISTORY_FEATURES)
        return Lookup(broadcast_if_small(checkpoint(lookup.rows)), lookup.key)

    lookups, records = run_concurrently(
        lambda: map_concurrently(load_validated_lookup, HISTORIES),
        lambda: read_student_stream(warehouse, data_dir, bytes_per_batch),
    )
    columns = (SEQUENCE, *MUNICIPALITY_YEAR_KEYS, "id_aluno", "label_alfabetizado")

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        batch_df = checkpoint(batch_df)
        municipalities = checkpoint(
            enrich(batch_df.groupBy(*MUNICIPALITY_YEAR_KEYS).count(), lookups)
        )
        municipality_lookup = Lookup(municipalities, MUNICIPALITY_YEAR_KEYS)
        enriched.append(
            skew_aware_join(
                batch_df, municipality_lookup, size="count", spread_by=SEQUENCE
            ),
            batch,
        )

    deduplicated = (
        _to_valid_students(records).select(*columns).dropDuplicates([SEQUENCE])
    )
    catch_up(warehouse, name, deduplicated, write_batch)
    return enriched.read()


def _apply_count_deltas(rates: Table, changes: UpsertChanges) -> DataFrame:
    """Return the stored counts plus the added students, minus the replaced students."""

    def to_deltas(students: DataFrame, sign: int) -> DataFrame:
        counts = to_aliased_columns(
            alunos=f"{sign}L", alfabetizados=f"{sign} * label_alfabetizado"
        )
        return students.select(*MUNICIPALITY_YEAR_KEYS, *counts)

    deltas = to_deltas(changes.added, 1).union(to_deltas(changes.replaced, -1))
    if rates.exists():
        deltas = deltas.union(rates.read().select(*deltas.columns))
    sums = to_aliased_columns(alunos="sum(alunos)", alfabetizados="sum(alfabetizados)")
    return deltas.groupBy(*MUNICIPALITY_YEAR_KEYS).agg(*sums).filter("alunos > 0")


def stream_goal_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain running municipal literacy rates and flag municipalities below their goal."""
    warehouse = Warehouse(spark, output_dir)
    name = "monitor_metas"
    rates = warehouse.table("gold", name)
    students = warehouse.table("state", name, "ano")
    goals, records = run_concurrently(
        lambda: context.load_lookups(spark, data_dir, [GOAL]),
        lambda: read_student_stream(warehouse, data_dir, bytes_per_batch),
    )

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        # Commit the rates first, with their batch ID. If the job fails between the two commits,
        # the replay computes the same changes and applies them only to the student table.
        changes = compute_upsert_changes(students, batch_df, STUDENTS.key)
        if not rates.has_batch(batch):
            updated_rates = enrich(_apply_count_deltas(rates, changes), goals).select(
                "*",
                *to_aliased_columns(
                    taxa_realizada=RATE, meta=GOAL, below_goal=f"{RATE} < {GOAL}"
                ),
            )
            rates.replace(updated_rates.drop(GOAL), batch)
        apply_upsert_changes(students, changes, STUDENTS.key, batch)

    columns = (*MUNICIPALITY_YEAR_KEYS, "id_aluno", "label_alfabetizado", SEQUENCE)
    catch_up(warehouse, name, _to_valid_students(records).select(*columns), write_batch)
    return rates.read()

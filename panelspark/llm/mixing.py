"""Mixing sources to target weights by Pareto order sampling, in built-in functions only.

A source whose target is 2.4 times its size gives every document twice for certain. The other 0.4
is a sample whose size is fixed beforehand, in the unit of the targets. Documents are ranked by
their random odds divided by their odds of inclusion, and the lowest ranks fill the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panelspark.functions.expressions import array_of, literal, to_aliased_columns
from panelspark.llm.corpus import (
    salted_left_join,
    nest_row,
    lookup,
    unnest_row,
    split_words,
)
from panelspark.operators.ordering import with_row_number
from panelspark.session import checkpoint

WORD_COUNT_EXPR = f"size({split_words('text')})"
# Makes a full-length document about twice as likely to be drawn as a snippet.
LENGTH_PREFERENCE_EXPR = "size / (size + 200)"

# Adds ``weight`` to a frame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Deal out the weights in turn to the sources, ordered by code point with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ordered = with_row_number(sources, col("source").asc_nulls_last())
        weight = (
            f"{array_of(map(float, weights))}[int((position - 1) % {len(weights)})]"
        )
        return ordered.withColumn("weight", expr(weight)).drop("position")

    return weigh


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Weigh sources by name; all other sources, and null, weigh ``others``."""
    table = f"map_from_arrays({array_of(weights)}, {array_of(map(float, weights.values()))})"
    weight = f"coalesce({table}[source], {literal(float(others))})"
    return lambda sources: sources.withColumn("weight", expr(weight))


def _odds(probability: str) -> str:
    return f"try_divide({probability}, 1 - {probability})"


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Share out the mix by weight, and then what capped sources can't take, until none is above."""
    cap = f"double({max_copies} * source_size)"
    per_weight, capped_before = 0.0, None
    while True:
        is_capped = f"{literal(per_weight)} * weight >= {cap}"
        capped, left, weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{literal(float(share))} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if capped == capped_before or not weight:
            target = f"least({cap}, {literal(per_weight)} * weight)"
            return sources.withColumn("target", expr(target))
        per_weight = max(per_weight, left / weight)
        capped_before = capped


def _build_source_plans(
    sized: DataFrame, weights: WeightFunction, share: float, max_copies: int
) -> DataFrame:
    """Per source: its target, its certain copies, and the size of the sample for the rest."""
    totals = to_aliased_columns(
        members="count(*)",
        source_size="sum(size)",
        mean_preference="double(try_divide(sum(size * preference), sum(size)))",
    )
    sources = checkpoint(sized.groupBy("stratum", "source").agg(*totals))
    sources = _allocate_targets(checkpoint(weights(sources)), share, max_copies)
    return checkpoint(
        sources.drop("source", "weight")
        .selectExpr("*", "floor(try_divide(target, source_size)) AS certain")
        .selectExpr("*", "target - certain * source_size AS sample_size")
        .selectExpr("*", "try_divide(sample_size, source_size) AS fraction")
        .selectExpr("*", "ceil(sqrt(members)) AS slices")
    )


def _rank_documents(sized: DataFrame, plans: DataFrame) -> DataFrame:
    """Give every document its probability of inclusion, its rank and its slice of the ranks.

    The probabilities stay between 0 and 1, and weighted by size they add up to the sample's size.
    """
    inclusion = "fraction + fraction * (1 - fraction) * (preference - mean_preference)"
    relative = f"rank * {_odds('fraction')}"
    return (
        salted_left_join(sized, plans, ["stratum"], spread_by="draw")
        .selectExpr("*", f"{inclusion} AS inclusion")
        .selectExpr("*", f"try_divide({_odds('draw')}, {_odds('inclusion')}) AS rank")
        .selectExpr("*", f"floor(slices * (1 - 1 / (1 + {relative}))) AS slice")
    )


def _with_preceding_size(
    rows: DataFrame, group: Sequence[str], order: str
) -> DataFrame:
    sizes = rows.groupBy(*group, order).agg(F.sum("size").alias("size"))
    running = f"sum(size) OVER (PARTITION BY {', '.join(group)} ORDER BY {order})"
    return sizes.selectExpr("*", f"{running} - size AS before")


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Per source, the slice and the rank at which its sample comes nearest to its size.

    No source is sorted. Of n documents, the sums of √n slices show where the sample ends, and only
    that slice, of about √n documents, is put in order.
    """
    slices = _with_preceding_size(
        ranked.filter("sample_size > 0"), ["stratum", "sample_size"], "slice"
    )
    last_slices = slices.filter(
        "before <= sample_size AND sample_size < before + size"
    ).selectExpr("stratum", "slice", "sample_size - before AS room")
    in_last = ranked.join(lookup(checkpoint(last_slices)), ["stratum", "slice"])
    return (
        _with_preceding_size(in_last, ["stratum", "slice", "room"], "rank")
        .groupBy("stratum", col("slice").alias("last_slice"))
        .agg(
            *to_aliased_columns(
                last_rank="max(IF(before + size / 2 <= room, rank, NULL))"
            )
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    size: str = WORD_COUNT_EXPR,
    preference: str = LENGTH_PREFERENCE_EXPR,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and the ``copies`` to be taken.

    The sources share ``share`` times the corpus's size by weight. No target exceeds ``max_copies``
    times its source's size, and the excess is shared by the others. What a source gives is within
    half a document of its target. ``size`` is SQL over a row; with ``"1"``, targets and samples are
    numbers of documents. ``preference`` is SQL over ``size`` and the struct ``row``, from 0 to 1,
    and tilts the probabilities of ``inclusion`` within a source.

    Draws are a hash of ``seed``, ``doc_id`` and ``text``, so reruns agree however the rows are
    partitioned. Repeated rows each count; they tie in rank and are drawn together, like one
    document. A null source is a source, and a null ``doc_id`` is an id. Null and empty texts have
    size 0 and no copies, long ones are never cut, and no rows give no rows. Other columns pass
    through unless a result has their name and replaces them. Texts aren't shuffled unless there are
    too many sources to broadcast.
    """
    sized = nest_row(
        docs,
        source="source",
        stratum="coalesce(concat('=', source), 'null')",
        size=f"bigint(coalesce({size}, 0))",
        draw=f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / pow(2, 52)",
    ).selectExpr("*", f"cast(coalesce({preference}, 0) AS decimal(4, 3)) AS preference")
    narrow = checkpoint(sized.drop("row"))
    plans = _build_source_plans(narrow, weights, share, max_copies)
    plans = checkpoint(
        plans.join(
            _find_sample_cutoffs(_rank_documents(narrow, plans)), "stratum", "left"
        )
    )
    return unnest_row(
        _rank_documents(sized, plans),
        size="size",
        source_size="source_size",
        target="target",
        inclusion="IF(size > 0, inclusion, 0)",
        copies="IF(size > 0, int(certain) + IF(slice < last_slice OR rank <= last_rank, 1, 0), 0)",
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row, unchanged, as often as ``plan_mix`` takes it by its words."""
    inputs = nest_row(docs, doc_id="doc_id", text="text", source="source")
    plan = plan_mix(inputs, weights, share, max_copies, seed=seed)
    return unnest_row(plan.selectExpr("explode(array_repeat(row, copies)) AS row"))

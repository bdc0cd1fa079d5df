"""Line deduplication using an exact set-similarity join.

1. Count tokens across the corpus and sort each line's tokens by ascending frequency.
2. Keep only the earliest line per token set, so repeated boilerplate collapses to one row.
3. Self-join lines on their prefix tokens, pruning most pairs with filters. The postings of hot
   tokens are split into parts to limit skew.
4. Verify candidate pairs against their actual words.

One earlier match is enough to mark a line as a duplicate. Each line therefore starts with a few
candidates from its own parts, and only unresolved lines are retried with more, until all are
resolved. This handles large clusters of similar lines in linear time without missing any match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from panelspark.functions.expressions import let, to_aliased_columns
from panelspark.llm.corpus import (
    WORD_PATTERN,
    Materializer,
    salted_left_join,
    nest_row,
    lookup,
    scratch_tables,
    unnest_row,
    split_words,
)
from panelspark.llm.prefix_filter import (
    PrefixFilter,
    quantise_frequencies,
    sort_postings,
    posting_dtype,
)
from panelspark.llm.tokens import (
    Tokens,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    iter_text_blocks,
)
from panelspark.operators.joins import Lookup, skew_aware_join
from panelspark.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_LINE_KEYS = ["doc", "line"]
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_LINE_SCHEMA = (
    "doc long, line long, print_a long, print_b long, size int, prefix array<int>,"
    " bitmap array<long>"
)
_GROUP_KEYS = ["tier", "bucket", "parts", "part"]
_POSTINGS_SCHEMA = "tier long, bucket long, parts long, part long, postings binary"
_CANDIDATE_SCHEMA = f"{_POSTINGS_SCHEMA}, role string, doc long, line long, earlier_doc long, earlier_line long"
_COUNTER_SEGMENTS = 1024
# Any token outside the top N accounts for less than 1/N of all postings.
_MAX_HOT_TOKENS = 1 << 16
_SAMPLES_PER_PART = 64
_FIRST_CANDIDATES, _CANDIDATE_GROWTH = 4, 64


@dataclass(frozen=True)
class LineDedupConfig:
    """Jaccard similarity threshold and tuning parameters for line deduplication.

    The tuning parameters affect performance but never results. Tokens are hashed into
    ``2 ** counter_bits`` counters, and one byte per counter is broadcast.
    """

    threshold: float = 0.8
    counter_bits: int = 22
    postings_per_bucket: int = 1 << 17
    postings_per_part: int = 1 << 13

    @property
    def filters(self) -> PrefixFilter:
        """The prefix filter, with the threshold as a fraction to avoid floating-point error."""
        return PrefixFilter(Fraction(self.threshold).limit_denominator(10_000))


def _compute_token_frequencies(texts: DataFrame, num_counters: int) -> np.ndarray:
    """Return the quantised token frequency of each hash counter across all texts."""
    segments = np.arange(_COUNTER_SEGMENTS + 1)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for block in iter_text_blocks(batches):
            np.add.at(
                counts,
                Tokens.words(block["text"]).hashes() & (num_counters - 1),
                np.uint32(1),
            )
        if counts.any():
            blobs = to_binary_array(
                segments * (num_counters // _COUNTER_SEGMENTS), counts
            )
            yield pa.record_batch({"segment": segments[:-1], "counts": blobs})

    def merge_and_quantise(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            get_bytes_and_offsets(b["counts"])[0].view(np.uint32).reshape(len(b), -1)
            for b in batches
        )
        quantised = quantise_frequencies(
            sum(counts.sum(axis=0, dtype=np.int64) for counts in batch_counts)
        )
        yield pa.record_batch({"segment": [key[0]], "classes": [quantised.tobytes()]})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "segment long, counts binary"
    )
    frequencies = partial_counts.groupBy("segment").applyInArrow(
        merge_and_quantise, "segment long, classes binary"
    )
    return get_bytes_and_offsets(frequencies.toArrow().sort_by("segment")["classes"])[0]


def _summarise_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    frequencies = _compute_token_frequencies(texts, 1 << config.counter_bits)
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)
    filters = config.filters

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            filters.summarise(block, broadcast_frequencies.value)
            for block in iter_text_blocks(batches)
        )

    return texts.mapInArrow(summarise, _LINE_SCHEMA)


def _find_hot_tokens(
    token_sets: DataFrame, postings_per_part: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted prefix tokens to split and their part counts, estimated from a sample."""
    sample_interval = max(1, postings_per_part // _SAMPLES_PER_PART)
    hot_tokens = (
        token_sets.filter(f"pmod(print_a, {sample_interval}) = 0")
        .selectExpr("explode(prefix) AS token")
        .groupBy("token")
        .agg(
            *to_aliased_columns(
                parts=f"ceil(count(*) * {sample_interval} / {postings_per_part})"
            )
        )
        .filter("parts > 1")
        .orderBy(desc("parts"), "token")
        .limit(_MAX_HOT_TOKENS)
    )
    tokens, part_counts = hot_tokens.toArrow().sort_by("token").columns
    return tokens.to_numpy(), part_counts.to_numpy()


def _group_postings(token_sets: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Serialise the postings of all token sets per batch and group.

    Each hot token gets a dedicated bucket.
    """
    filters = config.filters
    estimated_postings = token_sets.selectExpr(
        f"coalesce(sum(size * {1 - config.threshold}D + 1), 1)"
    ).first()[0]
    num_buckets = math.ceil(estimated_postings / config.postings_per_bucket)
    hot_tokens, hot_part_counts = _find_hot_tokens(token_sets, config.postings_per_part)

    def pack_postings(tier: int, postings: np.ndarray) -> pa.RecordBatch:
        tokens = postings["token"].astype(np.int64)
        bucket = tokens % num_buckets
        num_parts = np.ones_like(tokens)
        part = np.zeros_like(tokens)
        hot_idx = np.flatnonzero(np.isin(tokens, hot_tokens))
        rank = np.searchsorted(hot_tokens, tokens[hot_idx])
        bucket[hot_idx], num_parts[hot_idx] = num_buckets + rank, hot_part_counts[rank]
        part[hot_idx] = (
            mix64(postings["doc"][hot_idx] ^ postings["line"][hot_idx]).view(np.int64)
            % num_parts[hot_idx]
        )
        group_ids = part * (num_buckets + len(hot_tokens)) + bucket
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
        keys = [column[order[starts]] for column in (bucket, num_parts, part)]
        blobs = to_binary_array(np.append(starts, len(order)), postings.take(order))
        return pa.record_batch(
            [np.full(len(starts), tier), *keys, blobs], [*_GROUP_KEYS, "postings"]
        )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_postings(*tier_postings)
            for batch in batches
            for tier_postings in filters.postings(batch)
        )

    postings = token_sets.select(*_LINE_KEYS, "size", "prefix", "bitmap").mapInArrow(
        build_postings, _POSTINGS_SCHEMA
    )
    return postings.selectExpr("*", "true AS probes", "true AS indexed")


def _find_candidates(
    postings: DataFrame, filters: PrefixFilter, candidate_limit: int
) -> DataFrame:
    """Join the postings within each group and tag each output row with a ``role``.

    'pair' rows are candidate pairs. 'probe' rows are postings not yet compared with all postings of
    their token, because the scan stopped early or the token is split into parts. 'index' rows are
    the postings of those tokens.
    """

    def join_group(key: tuple, group: pa.Table) -> pa.Table:
        tier, _, num_parts, _ = (value.as_py() for value in key)

        def unpack_postings(flag_column: str) -> np.ndarray:
            data = get_bytes_and_offsets(group["postings"].filter(group[flag_column]))[
                0
            ]
            return sort_postings(data.view(posting_dtype(tier)))

        def build_rows(role: str, line_keys: np.ndarray, blobs: pa.Array) -> pa.Table:
            constants = [pa.repeat(value, len(blobs)) for value in (*key, role)]
            names = [
                *_GROUP_KEYS,
                "role",
                *_LINE_KEYS,
                "earlier_doc",
                "earlier_line",
                "postings",
            ]
            return pa.table([*constants, *line_keys, blobs], names)

        def pack_rows(role: str, selected: np.ndarray) -> pa.Table:
            line_keys = np.stack([selected["doc"], selected["line"]] * 2)
            return build_rows(
                role, line_keys, to_binary_array(np.arange(len(selected) + 1), selected)
            )

        index = unpack_postings("indexed")
        probes = (
            index
            if group["probes"].equals(group["indexed"])
            else unpack_postings("probes")
        )
        later, earlier, truncated = filters.candidates(probes, index, candidate_limit)
        pair_keys = [probes[name][later] for name in _LINE_KEYS] + [
            index[name][earlier] for name in _LINE_KEYS
        ]
        pending_probes = probes if num_parts > 1 else probes.take(truncated)
        pending_index = index.take(
            np.flatnonzero(np.isin(index["token"], pending_probes["token"]))
        )
        pairs = build_rows(
            "pair", np.stack(pair_keys), pa.nulls(len(later), pa.binary())
        )
        return pa.concat_tables(
            [
                pairs,
                pack_rows("probe", pending_probes),
                pack_rows("index", pending_index),
            ]
        )

    return postings.groupBy(*_GROUP_KEYS).applyInArrow(join_group, _CANDIDATE_SCHEMA)


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    """Aggregate line keys into a sorted array of line ``numbers`` per text."""
    line_number = "line & 4294967295"
    return line_keys.groupBy("doc", expr(f"line - ({line_number}) AS first_line")).agg(
        *to_aliased_columns(numbers=f"sort_array(collect_set(int({line_number})))")
    )


def _lookup_lines(
    line_keys: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Look up the ``content`` of the lines with the given keys."""
    lines_expr = (
        "transform(numbers, i -> struct(first_line + i AS line, lines[i] AS content))"
    )
    matched_texts = texts.join(
        lookup(materialize(_collect_line_numbers(line_keys))), ["doc", "first_line"]
    )
    return materialize(
        matched_texts.selectExpr(
            "doc", f"inline({let(lines_expr, lines=r"split(text, '\n')")})"
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    lines: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return the keys of lines whose Jaccard similarity to a candidate meets the threshold."""
    earlier_keys = ["earlier_doc", "earlier_line"]
    pairs = materialize(
        candidates.filter("role = 'pair'").select(*_LINE_KEYS, *earlier_keys).distinct()
    )
    earlier = checkpoint(
        pairs.groupBy(*earlier_keys).agg(*to_aliased_columns(members="count(*)"))
    )
    earlier = materialize(
        lines.toDF(*earlier_keys, "earlier_content").join(lookup(earlier), earlier_keys)
    )
    is_match = let(
        f"(size(a) + size(b) - either) * {threshold.denominator}L"
        f" >= either * {threshold.numerator}L",
        a=f"array_distinct({split_words('content')})",
        b=f"array_distinct({split_words('earlier_content')})",
        either="size(array_distinct(a || b))",
    )
    # Both sides contain text and grow with the corpus, so always use a salted shuffle join.
    later = lines.join(lookup(pairs), _LINE_KEYS)
    joined = skew_aware_join(
        later, Lookup(earlier, tuple(earlier_keys)), "members", "doc, line", limit=0
    )
    return materialize(joined.filter(is_match).select(*_LINE_KEYS))


def _find_matching_sets(
    token_sets: DataFrame,
    texts: DataFrame,
    config: LineDedupConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the line keys of the distinct token sets that match an earlier set."""
    filters = config.filters
    candidate_limit = _FIRST_CANDIDATES
    candidates = materialize(
        _find_candidates(_group_postings(token_sets, config), filters, candidate_limit)
    )
    line_keys = candidates.select(*_LINE_KEYS).union(
        candidates.select("earlier_doc", "earlier_line")
    )
    lines = _lookup_lines(line_keys, texts, materialize)
    common_columns = "tier", "bucket", "1L AS parts", "postings"
    index = candidates.filter("role = 'index'").selectExpr(
        *common_columns, "part", "false AS probes"
    )
    matches = []
    while True:
        matches.append(
            _verify_candidates(candidates, lines, filters.threshold, materialize)
        )
        unresolved = materialize(
            candidates.filter("role = 'probe'").join(
                matches[-1], _LINE_KEYS, "left_anti"
            )
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches).distinct()
        explode_parts = "explode(IF(parts > 1, sequence(0, parts - 1), array(part)))"
        postings = index.union(
            unresolved.selectExpr(*common_columns, explode_parts, "true")
        )
        candidate_limit *= _CANDIDATE_GROWTH
        postings = postings.withColumn("indexed", ~col("probes"))
        candidates = materialize(_find_candidates(postings, filters, candidate_limit))


def _find_duplicate_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the ``numbers`` of lines that match an earlier line, for each text that has any."""
    with scratch_tables(texts.sparkSession) as materialize:
        lines = materialize(_summarise_lines(texts, config))
        aggs = to_aliased_columns(
            first="min(struct(doc, line, size, prefix, bitmap))", members="count(*)"
        )
        token_sets = materialize(
            lines.groupBy(*_FINGERPRINT_COLUMNS)
            .agg(*aggs)
            .select(*_FINGERPRINT_COLUMNS, "members", "first.*")
        )
        duplicate_sets = token_sets.filter("members > 1").selectExpr(
            *_FINGERPRINT_COLUMNS, "members", "doc AS first_doc", "line AS first_line"
        )
        exact_duplicates = salted_left_join(
            lines.select(*_LINE_KEYS, *_FINGERPRINT_COLUMNS),
            duplicate_sets,
            _FINGERPRINT_COLUMNS,
            "doc, line",
        )
        exact_duplicates = exact_duplicates.filter(
            "doc != first_doc OR line != first_line"
        ).select(*_LINE_KEYS)
        near_duplicates = _find_matching_sets(token_sets, texts, config, materialize)
        return checkpoint(
            _collect_line_numbers(exact_duplicates.union(near_duplicates))
        )


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines that match an earlier line from ``text`` and list them in ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and may be any length. Two lines match if the
    Jaccard similarity of their word sets is at or above the threshold. A line is earlier if it has
    a smaller ``doc_id`` or comes first in the same text, even if it is itself removed. Lines with
    no words are always kept, so null and blank texts are unchanged.

    Rows with the same id and text are treated as one document and get the same result. Different
    texts with the same id are ordered by hash, as are rows with a null id, which sort last. Empty
    input produces empty output. Other columns pass through, including nulls, unless overwritten by
    an output column of the same name.
    """
    nested = nest_row(
        docs,
        doc=f"coalesce(bigint(doc_id), shiftrightunsigned(xxhash64(1, text), 2) + {1 << 62}L)",
        first_line="shiftleft(shiftrightunsigned(xxhash64(text), 33), 32)",
    )
    duplicates = _find_duplicate_lines(
        nested.select("doc", "first_line", "row.text"), config
    )
    retained_numbers = "array_except(sequence(0, size(lines) - 1), numbers)"
    joined_lines = rf"array_join(transform({retained_numbers}, i -> lines[i]), '\n')"
    deduped_text = let(joined_lines, lines=r"split(row.text, '\n')")
    return unnest_row(
        nested.join(lookup(duplicates), ["doc", "first_line"], "left"),
        text=f"IF(numbers IS NULL, row.text, {deduped_text})",
        removed_lines="coalesce(numbers, array())",
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Apply ``dedup_lines`` without adding columns, dropping rows that lose all their words."""
    deduped = dedup_lines(nest_row(docs, doc_id="doc_id", text="text"), config)
    retained_text = f"explode(IF(size(removed_lines) = 0 OR text RLIKE r'{WORD_PATTERN}', array(text), NULL))"
    return unnest_row(
        deduped.selectExpr("row", f"{retained_text} AS text"), text="text"
    )

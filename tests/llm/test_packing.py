"""Tests that packing matches a linear best-fit search and round-trips token IDs exactly."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm.encoding import BlockEncoder
from panelspark.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenise_into_chunks,
    pack_chunks,
)
from panelspark.llm.queries import TOKENIZER_FILE, packed_pieces, packing_plan
from tests.llm.corpora import (
    make_documents_table,
    to_partitioned_df,
    generate_text,
    collect_records,
    sample,
    sample_dir,
)

FRAGMENTS = [*"  \n\t\xa0\x85 \x1c'", "'s", "<|endoftext|>", "12"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return BlockEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_packer_selects_fullest_sequence_with_enough_capacity(case):
    capacity, lengths = case
    packer, used = BestFitPacker(capacity), Counter()
    for length in lengths:
        expected_offset = max(
            (n for n in used.values() if n + length <= capacity), default=0
        )
        sequence_id, offset = packer.place(length)
        assert offset == used[sequence_id] == expected_offset
        used[sequence_id] += length


def test_sample_is_chunked_correctly_and_packed_near_capacity(spark, ids_of):
    chunks_pdf = packed_pieces(spark, sample_dir()).toPandas()
    token_ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in sample("documents")
    }
    assert chunks_pdf.groupby("doc_id").length.sum().to_dict() == {
        k: len(v) for k, v in token_ids.items()
    }
    for row in chunks_pdf.itertuples():
        first_length = (len(token_ids[row.doc_id]) - 1) % 2048 + 1
        expected = (
            (first_length + 2048 * (row.piece - 1), 2048)
            if row.piece
            else (0, first_length)
        )
        assert (row.start, row.length) == expected
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    chunks_pdf = chunks_pdf.sort_values("offset")
    ends = chunks_pdf.groupby("sequence_id").length.cumsum()
    assert (ends - chunks_pdf.length == chunks_pdf.offset).all() and ends.max() == 2048
    assert chunks_pdf.sequence_id.nunique() <= 1.01 * chunks_pdf.length.sum() / 2048


def test_edge_case_rows_round_trip_across_shards(spark, tokenizer_file, ids_of):
    exact_fit_text = " a" * 15
    rows = [
        (1, None),
        (2, ""),
        (None, "é 語"),
        (3, exact_fit_text),
        (3, exact_fit_text),
        (4, generate_text(0, 5_000)),
    ]
    docs_df = to_partitioned_df(spark, make_documents_table(rows), ["ids", "length"])
    chunks_df = tokenise_into_chunks(docs_df, tokenizer_file, 16).selectExpr(
        "*", "0 AS shard", "'' AS offset"
    )
    packed_df = pack_chunks(chunks_df, shards=3, capacity=16)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    actual = {}
    for row in collect_records(packed_df.orderBy("piece")):
        token_ids = np.frombuffer(
            sequences[row["sequence_id"]], "<u4", row["length"], 4 * row["offset"]
        )
        actual.setdefault(row["doc_id"], []).extend(token_ids)
    assert actual == {doc_id: ids_of(text) for doc_id, text in rows} | {
        3: 2 * ids_of(exact_fit_text)
    }
    assert max(map(len, sequences.values())) == 4 * 16
    assert collect_records(packing_plan(docs_df.limit(0))) == []

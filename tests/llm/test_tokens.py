"""Tests for vectorised tokenisation against plain Python string operations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.tokens import Tokens, count_hashes_per_parent, iter_text_blocks
from tests.llm.corpora import words


def decode_tokens(tokens):
    ends = tokens.starts + tokens.lengths
    return [
        tokens.content[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, ends)
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aab\0é語 \n\t\x0b\xa0", max_size=60), min_size=1))
def test_splits_words_and_hashes_them_without_collisions(texts):
    tokens = Tokens.words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert decode_tokens(tokens) == expected
    assert np.diff(tokens.bounds).tolist() == [len(words(text)) for text in texts]
    hashes = tokens.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_terms_are_lowercased_and_stripped_of_punctuation():
    actual = decode_tokens(Tokens.terms(pa.array(["¡Hola!, “ÉTÉ”—x2\xa0y_z"])))
    assert actual == ["hola", "été", "x2", "y", "z"]


def test_counts_hashes_when_parents_exceed_one_sort_batch():
    rng = np.random.default_rng(0)
    parents = np.sort(rng.integers(0, 10_000, 30_000))
    hashes = rng.integers(0, 3, 30_000)
    actual = zip(*count_hashes_per_parent(parents, hashes))
    assert [((p, h), n) for p, h, n in actual] == sorted(
        Counter(zip(parents, hashes)).items()
    )


def test_text_blocks_do_not_split_rows():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 5, "d"]
    batch = pa.record_batch({"text": texts})
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks([batch, batch[:0]], 10)
    ]
    assert blocks == [texts[:1], texts[1:5], texts[5:]]

"""Batch tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from panelspark.llm.tokens import get_bytes_and_offsets, concat_ranges
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The byte-level BPE pre-tokenization pattern, and the bytes that its alphabet maps to themselves.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Bytes that cannot start a Unicode whitespace character or a special token.
_STARTS_WORD = np.array(
    [b > 0x20 and b not in b"<\xc2\xe1\xe2\xe3" for b in range(256)]
)
_NOT_PLAIN_LATIN = r"[^\x{00}-\x{24F}]|<"
_WORDS_PER_BATCH = 1 << 16


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = [
        pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ]
    if (
        options != ["ByteLevel", True, False]
        or definition["normalizer"]
        or model["type"] != "BPE"
    ):
        return None
    added_tokens = definition["added_tokens"]
    if any(
        token["content"][0] != "<" or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(
        model["vocab"][first] >= model["vocab"][second]
        for first, second in pairwise(merged_tokens)
    ):
        return None
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256)
    )
    tokens = [*map(chr, [*_PRINTABLE, *unicode_to_byte]), *merged_tokens]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class BlockEncoder:
    """Batch encoder whose ids match a ``tokenizers`` definition with ``add_special_tokens=False``.

    Byte-level BPE never merges across the space before a word, so texts are split there and only
    distinct words are encoded. Latin-script words use ``tiktoken``, which applies the same merges
    several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        ranks = _extract_merge_ranks(json.loads(definition))
        self._merger = ranks and Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words of all texts and each text's offsets into them."""
        content, byte_offsets = get_bytes_and_offsets(texts.fill_null(""))
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._merger:
            space_indices = np.flatnonzero(content[:-1] == 0x20)
            is_boundary[space_indices] = _STARTS_WORD[content[1:][space_indices]]
        is_boundary[byte_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return words.dictionary_encode(), np.searchsorted(word_offsets, byte_offsets)

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offsets into them."""
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words.slice(start, _WORDS_PER_BATCH)
            fallback_mask = (
                pc.match_substring_regex(batch, _NOT_PLAIN_LATIN)
                .to_numpy(False)
                .tolist()
            )
            for word, needs_fallback in zip(
                batch.to_numpy(False), fallback_mask, strict=True
            ):
                if needs_fallback or not self._merger:
                    ids.fromlist(
                        self._tokenizer.encode(word, add_special_tokens=False).ids
                    )
                else:
                    ids.fromlist(self._merger.encode_ordinary(word))
                offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. A null text yields an empty array."""
        words, text_offsets = self._words(texts)
        ids, offsets = self._encode_each(words.dictionary)
        indices = words.indices.to_numpy()
        token_counts = np.diff(offsets)
        for start, end in pairwise(text_offsets):
            yield ids[
                concat_ranges(
                    offsets[indices[start:end]], token_counts[indices[start:end]]
                )
            ]

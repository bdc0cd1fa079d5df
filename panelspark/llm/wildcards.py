"""A vectorised Shift-And automaton that matches many globs against many strings at once.

Each glob uses one bit for its start state and one for each symbol other than ``*``. A set bit means
the glob has matched up to that symbol. The bits of all globs are packed into as many 64-bit words
as needed, so each input character advances every glob with a shift, two ANDs and an OR.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GLOB_SYMBOL_PATTERN = re.compile(r"\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Matches whole strings against globs given in priority order.

    ``*`` matches any sequence of characters, ``?`` matches a single character, and a backslash
    escapes the next one. Neither wildcard matches the ``separator`` character.
    """

    def __init__(self, globs: Sequence[str], separator: str) -> None:
        char_masks = {separator: 0}
        start_mask = loop_mask = any_char_mask = bit = 0
        last_bits = []
        for glob in globs:
            start_mask |= 1 << bit
            for symbol in _GLOB_SYMBOL_PATTERN.findall(glob):
                bit += symbol != "*"
                if symbol == "*":
                    loop_mask |= 1 << bit
                elif symbol == "?":
                    any_char_mask |= 1 << bit
                else:
                    char_masks[symbol[-1]] = char_masks.get(symbol[-1], 0) | 1 << bit
            last_bits.append(bit)
            bit += 1

        self.words = bit // 64 + 1
        # One mask row per literal character, plus a final row for all other characters.
        chars = [*sorted(char_masks), None]
        self._alphabet = np.array([ord(character) for character in chars[:-1]])
        self._enters = self._masks(
            [char_masks.get(c, 0) | any_char_mask * (c != separator) for c in chars]
        )
        self._stays = self._masks([loop_mask * (c != separator) for c in chars])
        self._start, self._accepting = self._masks(
            [start_mask, sum(1 << bit for bit in last_bits)]
        )
        self._last_bits = np.array(last_bits, np.int64)

    def _masks(self, masks: Sequence[int]) -> np.ndarray:
        packed = b"".join(mask.to_bytes(8 * self.words, "little") for mask in masks)
        return np.frombuffer(packed, "<u8").reshape(len(masks), self.words)

    def _final_states(self, strings: Sequence[str]) -> np.ndarray:
        """Return the final state for each string. Strings must be sorted by descending length."""
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        mask_rows = np.searchsorted(self._alphabet, code_points)
        mask_rows[self._alphabet.take(mask_rows, mode="clip") != code_points] = len(
            self._alphabet
        )
        offsets = np.cumsum([0, *map(len, strings)])
        states = np.tile(self._start, (len(strings), 1))
        num_active = len(strings)
        for position in range(len(strings[0])):
            while len(strings[num_active - 1]) <= position:
                num_active -= 1
            state = states[:num_active]
            mask_row = mask_rows[offsets[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[mask_row]
            state |= shifted & self._enters[mask_row]
        return states

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each string, or -1 if none matches."""
        matches = np.full(len(strings), -1, np.int32)
        longest_first = np.argsort([-len(string) for string in strings])
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self.words)
        for start in range(0, len(strings), batch_size):
            batch = longest_first[start : start + batch_size]
            accepted = self._final_states([strings[i] for i in batch]) & self._accepting
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[batch] = np.where(
                bits != 0, np.searchsorted(self._last_bits, lowest_bit), -1
            )
        return matches

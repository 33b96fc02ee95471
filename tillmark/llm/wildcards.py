"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Navarro and Raffinot, 2002).

Each pattern uses one bit for its start state and one for each character it must consume. The bits of all patterns
are packed into as many 64-bit words as needed, so one shift and two masks advance every pattern by one character.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from tillmark.llm import ragged

_WORD_BITS = 64
_GLOB_TOKEN = re.compile(r"\*\*+|\\.|.", re.DOTALL)
_MAX_STATE_WORDS_PER_BATCH = 1 << 17


class WildcardAutomaton:
    """Matches entire strings against a list of globs.

    `?` matches one character other than `/`, `*` matches zero or more such characters, and `**` matches any sequence
    of characters. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        char_masks, any_char_mask, star_mask, globstar_mask, accept_states = (
            defaultdict(int),
            0,
            0,
            0,
            [],
        )
        char_masks["/"] = 0
        state = -1
        for glob in globs:
            state += 1
            for token in _GLOB_TOKEN.findall(glob):
                if token.startswith("*"):
                    star_mask |= 1 << state
                    globstar_mask |= (token != "*") << state
                    continue
                state += 1
                if token == "?":
                    any_char_mask |= 1 << state
                else:
                    char_masks[token[-1]] |= 1 << state
            accept_states.append(state)

        self._words = state // _WORD_BITS + 1
        self._alphabet = np.array(sorted(map(ord, char_masks)))
        # The last row of each transition table handles characters that appear in no pattern.
        symbols = [*map(chr, self._alphabet), None]
        self._enters = self._packed(
            [
                char_masks[char] | (0 if char == "/" else any_char_mask)
                for char in symbols
            ]
        )
        self._stays = self._packed(
            [globstar_mask if char == "/" else star_mask for char in symbols]
        )
        self._initial = self._packed(
            [sum(1 << (accept_state + 1) for accept_state in [-1, *accept_states][:-1])]
        )
        self._finals = np.array(accept_states, np.intp)

    def _packed(self, masks: list[int]) -> np.ndarray:
        data = b"".join(
            mask.to_bytes(self._words * _WORD_BITS // 8, "little") for mask in masks
        )
        return np.frombuffer(data, "<u8").reshape(len(masks), self._words)

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each string, or -1 if none matches."""
        glob_indices = np.full(len(strings), -1)
        if len(self._finals):
            words, bits = np.divmod(self._finals, _WORD_BITS)
            batch_size = max(1, _MAX_STATE_WORDS_PER_BATCH // self._words)
            for start in range(0, len(strings), batch_size):
                matches = (
                    self._final_states(strings[start : start + batch_size])[:, words]
                    >> bits.astype(np.uint64)
                    & 1
                )
                glob_indices[start : start + batch_size] = np.where(
                    matches.any(axis=1), matches.argmax(axis=1), -1
                )
        return glob_indices

    def _final_states(self, strings: Sequence[str]) -> np.ndarray:
        """Run the automaton on all strings in lockstep. Sorting by descending length keeps the active ones first."""
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        symbols = np.searchsorted(self._alphabet, code_points)
        symbols[self._alphabet.take(symbols, mode="clip") != code_points] = len(
            self._alphabet
        )
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-lengths)
        starts = ragged.lengths_to_offsets(lengths)[order]
        states = np.repeat(self._initial, len(strings), axis=0)
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            symbol = symbols[starts[:num_active] + position]
            active = states[:num_active]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> (_WORD_BITS - 1)
            states[:num_active] = (
                shifted & self._enters[symbol] | active & self._stays[symbol]
            )
        return states[np.argsort(order)]

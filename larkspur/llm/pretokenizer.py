r"""Regex-free pre-tokenization for byte-level BPE.

BPE merges apply within pieces (pre-tokens), which are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so the state after every code point is computed with a vectorized prefix scan
(recursive doubling). Whether a code point starts a piece depends only on its state and those of its two neighbours.
"""

import sys
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The first six are also states, meaning that the automaton has just read a code point of that
# class. BLANK is whitespace other than U+0020, and the APOSTROPHE state means an apostrophe that starts a piece.
(
    LETTER,
    NUMBER,
    SYMBOL,
    SPACE,
    BLANK,
    APOSTROPHE,
    LETTER_STMD,
    LETTER_RV,
    LETTER_E,
    LETTER_L,
) = CLASSES = range(10)

# The remaining states: after 'r or 'v, after 'l, after a complete contraction, and outside the text.
AWAITS_E, AWAITS_L, CONTRACTED, OUTSIDE = range(6, 10)
STATES = range(10)

_SPECIAL_CLASSES = {
    " ": SPACE,
    "'": APOSTROPHE,
    "stmd": LETTER_STMD,
    "rv": LETTER_RV,
    "e": LETTER_E,
    "l": LETTER_L,
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    "\x1c\x1d\x1e\x1f": SYMBOL,
}

_CONTRACTIONS = {
    (APOSTROPHE, LETTER_STMD): CONTRACTED,
    (APOSTROPHE, LETTER_RV): AWAITS_E,
    (APOSTROPHE, LETTER_L): AWAITS_L,
    (AWAITS_E, LETTER_E): CONTRACTED,
    (AWAITS_L, LETTER_L): CONTRACTED,
}


@dataclass(frozen=True)
class Pretokenizer:
    """The automaton as lookup tables over transition ids. For a state `s`, id `s` is the constant transition to `s`."""

    function_of: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Self:
        """Build the lookup tables, assigning an id to every composition of character class transitions."""
        transitions = [(state,) * len(STATES) for state in STATES]

        def register(transition: tuple[int, ...]) -> int:
            if transition not in transitions:
                transitions.append(transition)
            return transitions.index(transition)

        id_by_class = [
            register(tuple(_next_state(state, char_class) for state in STATES))
            for char_class in CLASSES
        ]
        for first in transitions:
            for second_id in id_by_class:
                register(_compose(first, transitions[second_id]))
        return cls(
            np.array(id_by_class, np.uint8)[_code_point_classes()],
            np.array(
                [
                    [register(_compose(first, second)) for second in transitions]
                    for first in transitions
                ],
                np.uint8,
            ),
            np.array([_starts_piece(*states) for states in product(STATES, repeat=3)]),
        )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of every piece, followed by the end offset.

        `data` holds concatenated UTF-8 texts, delimited by `offsets`.
        """
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        text_bounds = np.searchsorted(byte_offsets, np.unique(offsets))
        first_indices = text_bounds[:-1]
        last_indices = text_bounds[1:] - 1

        states = self._scan(self.function_of.take(code_points), first_indices)
        prev_states = np.roll(states, 1).astype(np.uint16)
        next_states = np.roll(states, -1)
        prev_states[first_indices] = next_states[last_indices] = OUTSIDE
        is_start = self.starts_piece.take(
            (prev_states * len(STATES) + states) * len(STATES) + next_states
        )
        return np.append(byte_offsets[np.flatnonzero(is_start)], len(data))

    def _scan(self, transitions: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
        """Prefix-scan each text's transitions in place until all are constant, so that their ids are the states."""
        transitions[first_indices] = self.composed[OUTSIDE, transitions[first_indices]]
        stride = 1
        while transitions.max(initial=0) >= len(STATES):
            pairs = (
                transitions[:-stride].astype(np.uint16) * len(self.composed)
                + transitions[stride:]
            )
            transitions[stride:] = self.composed.take(pairs)
            stride *= 2
        return transitions


def _next_state(state: int, char_class: int) -> int:
    if char_class == APOSTROPHE and state in (SYMBOL, APOSTROPHE, SPACE):
        return SYMBOL
    return _CONTRACTIONS.get(
        (state, char_class), LETTER if char_class > APOSTROPHE else char_class
    )


def _starts_piece(prev_state: int, state: int, next_state: int) -> bool:
    if state in (SPACE, BLANK):
        # The last character of a whitespace run starts a new piece if more text follows.
        return prev_state not in (SPACE, BLANK) or next_state not in (
            SPACE,
            BLANK,
            OUTSIDE,
        )
    if prev_state == SPACE or state == CONTRACTED:
        return False
    if state in (AWAITS_E, AWAITS_L):
        return next_state != CONTRACTED
    base_classes = {APOSTROPHE: SYMBOL, AWAITS_E: LETTER, AWAITS_L: LETTER}
    return base_classes.get(prev_state, prev_state) != base_classes.get(state, state)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _code_point_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = ord("?")
    characters = pa.array(code_points.view("U1"))
    classes = np.full(len(characters), SYMBOL, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (BLANK, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    for special_chars, char_class in _SPECIAL_CLASSES.items():
        classes[list(map(ord, special_chars))] = char_class
    return classes

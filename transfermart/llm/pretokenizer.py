r"""Pre-tokenize text for byte-level BPE without using a regular expression.

BPE merges apply within pre-tokens, which are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite-state machine over character classes finds the same boundaries. Each character is a
state transition function, and function composition is associative, so the states at all positions
can be computed in one parallel prefix scan using a composition lookup table.
"""

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transfermart.llm.ragged import as_binary, from_binary

# Arrow treats these four separators as whitespace, but Unicode does not.
_NOT_WHITE_SPACE = slice(0x1C, 0x20)
_SURROGATES = slice(0xD800, 0xE000)


class CharClass(IntEnum):
    """Character classes for code points. Letters used in contractions have dedicated classes."""

    OTHER, DIGIT, BLANK, WHITE, APOSTROPHE, LETTER, S_T_M_D, R_V, E, L = range(10)


class State(IntEnum):
    """State after the input read so far. ``FRESH`` means start of text or a completed contraction."""

    FRESH, WORD, NUMBER, SIGNS, BLANK, WHITE, APOSTROPHE, AWAITING_E, AWAITING_L = (
        range(9)
    )


class BoundaryFlag(IntEnum):
    """Bit flags that mark where pre-tokens start.

    ``HERE`` adds a boundary at the current character, ``EARLIER`` adds one at the previous
    character, and ``UNDO`` removes the one at the previous character.
    """

    NONE, HERE, EARLIER, UNDO = 0, 1, 2, 4


_RUN_STATE_BY_CLASS = {
    CharClass.OTHER: State.SIGNS,
    CharClass.APOSTROPHE: State.SIGNS,
    CharClass.DIGIT: State.NUMBER,
    CharClass.BLANK: State.BLANK,
    CharClass.WHITE: State.WHITE,
}

_CONTRACTIONS = {
    (State.APOSTROPHE, CharClass.S_T_M_D): (State.FRESH, BoundaryFlag.NONE),
    (State.APOSTROPHE, CharClass.R_V): (State.AWAITING_E, BoundaryFlag.HERE),
    (State.APOSTROPHE, CharClass.L): (State.AWAITING_L, BoundaryFlag.HERE),
    (State.AWAITING_E, CharClass.E): (State.FRESH, BoundaryFlag.UNDO),
    (State.AWAITING_L, CharClass.L): (State.FRESH, BoundaryFlag.UNDO),
}

# States to fall back to when a partial contraction is not completed.
_CONTRACTION_FALLBACKS = {
    State.APOSTROPHE: State.SIGNS,
    State.AWAITING_E: State.WORD,
    State.AWAITING_L: State.WORD,
}


def split(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split valid UTF-8 `texts`, returning the pre-tokens and each text's offsets into them."""
    data, text_offsets = from_binary(texts)
    char_offsets = _character_offsets(data)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    text_starts = np.searchsorted(char_offsets, text_offsets[text_offsets < len(data)])
    pretoken_starts = _piece_starts(
        _build_char_classes().take(code_points), text_starts
    )
    pretoken_offsets = np.append(char_offsets[pretoken_starts], len(data))
    return as_binary(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, text_offsets
    )


def _step(state: State, char_class: CharClass) -> tuple[State, int]:
    """Return the next state and the boundary flags after consuming one character."""
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class]
    state = _CONTRACTION_FALLBACKS.get(state, state)
    run_state = _RUN_STATE_BY_CLASS.get(char_class, State.WORD)
    if state == run_state or {state, run_state} == {State.BLANK, State.WHITE}:
        return run_state, BoundaryFlag.NONE
    if state == State.BLANK:
        return run_state, BoundaryFlag.EARLIER
    flags = (
        BoundaryFlag.HERE | BoundaryFlag.EARLIER
        if state == State.WHITE
        else BoundaryFlag.HERE
    )
    return State.APOSTROPHE if char_class == CharClass.APOSTROPHE else run_state, flags


class _TransitionTables(NamedTuple):
    """Lookup tables over transition function IDs. 2D tables are flattened for one fast lookup."""

    within_text: np.ndarray  # character class -> function
    at_text_start: (
        np.ndarray
    )  # character class -> constant function that discards prior state
    composition: np.ndarray  # 256 * first function + second function -> function
    final_state: np.ndarray  # constant function -> state
    cuts: np.ndarray  # len(CharClass) * state + character class -> boundary flags


@cache
def _tables() -> _TransitionTables:
    steps = [
        tuple(_step(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    initial_steps = [(step[State.FRESH],) * len(State) for step in steps]
    transitions = list(dict.fromkeys(steps + initial_steps))
    for transition in transitions:
        composed = dict.fromkeys(
            tuple(step[state] for state in transition) for step in steps
        )
        transitions.extend(
            [candidate for candidate in composed if candidate not in transitions]
        )
    transition_ids = {transition: index for index, transition in enumerate(transitions)}
    composition = np.zeros((len(transitions), 256), np.uint8)
    for first, row in zip(transitions, composition):
        row[: len(transitions)] = [
            transition_ids[tuple(second[s] for s in first)] for second in transitions
        ]
    return _TransitionTables(
        np.array([transition_ids[transition] for transition in steps], np.uint8),
        np.array(
            [transition_ids[transition] for transition in initial_steps], np.uint8
        ),
        composition.ravel(),
        np.array([transition[State.FRESH] for transition in transitions], np.uint8),
        np.array(
            [
                _step(state, char_class)[1]
                for state in State
                for char_class in CharClass
            ],
            np.uint8,
        ),
    )


@cache
def _build_char_classes() -> np.ndarray:
    """Map every code point to its character class using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = code_points[_NOT_WHITE_SPACE] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    chars = as_binary(data, np.append(_character_offsets(data), len(data))).view(
        pa.string()
    )
    char_classes = np.full(len(chars), CharClass.OTHER, np.uint8)
    char_classes[np.asarray(pc.utf8_is_alpha(chars))] = CharClass.LETTER
    char_classes[np.asarray(pc.utf8_is_numeric(chars))] = CharClass.DIGIT
    char_classes[np.asarray(pc.utf8_is_space(chars))] = CharClass.WHITE
    char_classes[list(b" 'el")] = (
        CharClass.BLANK,
        CharClass.APOSTROPHE,
        CharClass.E,
        CharClass.L,
    )
    char_classes[list(b"stmd")] = CharClass.S_T_M_D
    char_classes[list(b"rv")] = CharClass.R_V
    return char_classes


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _piece_starts(char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    tables = _tables()
    transitions = tables.within_text.take(char_classes)
    transitions[text_starts] = tables.at_text_start[char_classes[text_starts]]
    prev_states = np.roll(tables.final_state.take(_scan(transitions)), 1)
    prev_states[text_starts] = State.FRESH
    flags = tables.cuts.take(prev_states * len(CharClass) + char_classes)
    is_start = flags & BoundaryFlag.HERE.value != 0
    is_start[:-1] |= flags[1:] & BoundaryFlag.EARLIER.value != 0
    is_start[:-1] &= flags[1:] != BoundaryFlag.UNDO.value
    return np.flatnonzero(is_start)


def _scan(transitions: np.ndarray) -> np.ndarray:
    """Compose transitions with an inclusive prefix scan, in linear work and logarithmic depth."""
    if len(transitions) < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _scan(_compose(transitions[:-1:2], transitions[1::2]))
    prefixes[2::2] = _compose(prefixes[1:-1:2], transitions[2::2])
    return prefixes


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _tables().composition.take(first.astype(np.uint16) << 8 | second)

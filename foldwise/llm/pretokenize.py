r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is mapped to a character class. One automaton scans the classes backwards and assigns each character
a role, resolving all lookahead in the pattern. A second scans the roles forwards and marks where pieces start.
Composing transition functions is associative, so both run as prefix scans rather than character by character.
"""

from collections.abc import Callable
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.batches import to_binary_array

# BORDER separates adjacent texts. SUFFIX, STEM, E and L are the letters used in contractions.
Class = IntEnum(
    "Class", "BORDER BLANK SPACE NUMBER OTHER QUOTE LETTER SUFFIX STEM E L", start=0
)
# QUOTE_1 and QUOTE_2 are apostrophes that start a one-letter and a two-letter contraction, respectively.
Role = IntEnum(
    "Role",
    "BORDER INNER_SPACE LAST_BLANK LAST_SPACE NUMBER OTHER QUOTE_1 QUOTE_2 LETTER SUFFIX STEM_E L_L E L",
    start=0,
)
State = IntEnum(
    "State", "CLOSED SPACES LEAD LETTERS NUMBERS OTHERS NEEDS_1 NEEDS_2", start=0
)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_N_CODE_POINTS = 0x110000


class Automaton:
    """A finite automaton with start state 0 and a precomputed table of all transition compositions."""

    def __init__(self, n_states: int, n_symbols: int, step: Callable[[int, int], int]):
        transitions = [
            tuple(int(step(state, symbol)) for state in range(n_states))
            for symbol in range(n_symbols)
        ]
        functions = list(dict.fromkeys(transitions))
        for prefix in functions:
            functions.extend(
                sorted(
                    {
                        _compose_transitions(prefix, transition)
                        for transition in transitions
                    }.difference(functions)
                )
            )
        self._of_symbol = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._from_start = np.array([function[0] for function in functions], np.uint8)
        self._is_open = np.array([len(set(function)) > 1 for function in functions])
        table = [
            [
                functions.index(_compose_transitions(first, second))
                for second in functions
            ]
            for first in functions
        ]
        self._composed = np.array(table, np.uint8)

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, computed with a prefix scan.

        Each pass doubles the number of transitions composed at each position. A position is skipped once its
        function is constant, since earlier symbols can no longer change it.
        """
        functions = _translate(symbols, self._of_symbol)
        pending = np.flatnonzero(_translate(functions, self._is_open).view(bool))
        stride = 1
        while len(pending := pending[pending >= stride]):
            functions[pending] = self._composed[
                functions[pending - stride], functions[pending]
            ]
            pending = pending[self._is_open[functions[pending]]]
            stride = 2 * stride
        return _translate(functions, self._from_start)


class Splitter:
    """Pre-tokenizer that combines the character class table with the backward and forward automata."""

    def __init__(self):
        self._classes = _build_class_table()
        self._roles = Automaton(len(Role), len(Class), _get_char_role)
        self._states = Automaton(
            len(State), len(Role), lambda state, role: _advance(state, role)[0]
        )
        self._starts = np.array(
            [_advance(state, role)[1] for state in State for role in Role]
        )

    def piece_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in the UTF-8 texts `data[offsets[i]:offsets[i + 1]]`."""
        classes = _translate(data, self._classes[:256])
        multibyte_starts = np.flatnonzero(data >= 0xC0)
        classes[multibyte_starts] = self._classes.take(
            _decode_code_points(data, multibyte_starts), mode="clip"
        )
        is_char_start = (data & 0xC0) != 0x80
        is_char_start[offsets[offsets < len(data)]] = True
        char_offsets = offsets - np.searchsorted(
            np.flatnonzero(~is_char_start), offsets
        )

        roles = self._roles.scan(
            np.insert(classes[is_char_start], char_offsets, Class.BORDER)[::-1]
        )[::-1]
        starts = _translate(
            self._states.scan(roles)[:-1] * np.uint8(len(Role)) + roles[1:],
            self._starts,
        )
        is_boundary = np.append(is_char_start, True)
        is_boundary[:-1][is_char_start] = starts.view(bool)[
            roles[1:] != np.uint8(Role.BORDER)
        ]
        return np.flatnonzero(is_boundary)


def _get_char_role(following: int, own: int) -> Role:
    """Return the role of a character of class `own`, given the next character's role, `following`."""
    if own in (Class.BLANK, Class.SPACE):
        if following in (
            Role.BORDER,
            Role.INNER_SPACE,
            Role.LAST_BLANK,
            Role.LAST_SPACE,
        ):
            return Role.INNER_SPACE
        return Role.LAST_BLANK if own == Class.BLANK else Role.LAST_SPACE
    if own == Class.QUOTE:
        return {
            Role.SUFFIX: Role.QUOTE_1,
            Role.STEM_E: Role.QUOTE_2,
            Role.L_L: Role.QUOTE_2,
        }.get(following, Role.OTHER)
    if own == Class.STEM:
        return Role.STEM_E if following == Role.E else Role.LETTER
    if own == Class.L and following in (Role.L, Role.L_L):
        return Role.L_L
    return Role[Class(own).name]


def _advance(state: int, role: int) -> tuple[State, bool]:
    """Return the state after a character and whether that character starts a piece."""
    if role == Role.BORDER:
        return State.CLOSED, False
    if role >= Role.LETTER:
        if role != Role.LETTER and state in (State.NEEDS_1, State.NEEDS_2):
            return State.CLOSED if state == State.NEEDS_1 else State.NEEDS_1, False
        return State.LETTERS, state not in (State.LETTERS, State.LEAD)
    if role in (Role.NUMBER, Role.OTHER):
        next_state = State.NUMBERS if role == Role.NUMBER else State.OTHERS
        return next_state, state not in (next_state, State.LEAD)
    if role in (Role.QUOTE_1, Role.QUOTE_2):
        if state in (State.OTHERS, State.LEAD):
            return State.OTHERS, False
        return State.NEEDS_1 if role == Role.QUOTE_1 else State.NEEDS_2, True
    if role == Role.INNER_SPACE:
        return State.SPACES, state != State.SPACES
    return State.LEAD if role == Role.LAST_BLANK else State.CLOSED, True


def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:_N_CODE_POINTS].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    table = np.full(_N_CODE_POINTS, Class.OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        Class.LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = Class.NUMBER
    table[_WHITE_SPACE] = Class.SPACE
    table[list(b" '")] = Class.BLANK, Class.QUOTE
    contraction_classes = {
        b"stmd": Class.SUFFIX,
        b"rv": Class.STEM,
        b"e": Class.E,
        b"l": Class.L,
    }
    for letters, char_class in contraction_classes.items():
        table[list(letters)] = char_class
    return table


def _decode_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences that begin at `starts`."""
    lead_bytes = data[starts].astype(np.int32)
    n_continuation = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x3F >> n_continuation)
    for i in (1, 2, 3):
        code_points = np.where(
            n_continuation >= i,
            code_points << 6 | data.take(starts + i, mode="clip") & 0x3F,
            code_points,
        )
    return code_points


def _translate(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[values]` for single-byte values without upcasting them to the index dtype."""
    return np.frombuffer(
        bytearray(values.tobytes()).translate(table.tobytes().ljust(256, b"\0")),
        np.uint8,
    )


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)

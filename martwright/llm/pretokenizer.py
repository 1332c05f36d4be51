"""Split texts into the pieces that byte-level BPE encodes independently, without a regex engine.

A piece is one of the contractions 's 't 're 've 'm 'll 'd; a run of letters, of numbers or of
other symbols, with an optional leading space; or a run of whitespace.

Each code point has a character class, and each class defines a transition function of a small
finite automaton. Function composition is associative, so a vectorised prefix scan gives the state
after every code point. Piece boundaries are then looked up from the previous, current and next
states.
"""

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import to_binary_array, decode_code_points

# EDGE separates texts. STMD, RV, L and E are the letters that occur in contractions.
Class = IntEnum(
    "Class", "EDGE SYMBOL LETTER NUMBER SPACE BLANK APOSTROPHE STMD RV L E", start=0
)
# QUOTE follows an apostrophe that begins a piece; CONTRACTED follows a complete contraction.
State = IntEnum(
    "State",
    "EDGE SYMBOL WORD NUMBER SPACE BLANK QUOTE QUOTE_RV QUOTE_L CONTRACTED",
    start=0,
)

# The code points with the Unicode property White_Space, other than the space itself.
_WHITESPACE_CODE_POINTS = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_CLASS_MEMBERS = {
    Class.SPACE: b" ",
    Class.BLANK: _WHITESPACE_CODE_POINTS,
    Class.APOSTROPHE: b"'",
    Class.STMD: b"stmd",
    Class.RV: b"rv",
    Class.L: b"l",
    Class.E: b"e",
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Class.STMD): State.CONTRACTED,
    (State.QUOTE, Class.RV): State.QUOTE_RV,
    (State.QUOTE, Class.L): State.QUOTE_L,
    (State.QUOTE_RV, Class.E): State.CONTRACTED,
    (State.QUOTE_L, Class.L): State.CONTRACTED,
}


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of all pieces in the UTF-8 buffer `data`, delimited by `text_offsets`."""
    code_points, byte_offsets = decode_code_points(data)
    text_boundaries = byte_offsets.searchsorted(text_offsets)
    classes = np.insert(_class_table().take(code_points), text_boundaries, Class.EDGE)
    states = _scan(classes).astype(np.uint16)
    state_triples = (states[:-2] * len(State) + states[1:-1]) * len(State) + states[2:]
    is_piece_start = _boundary_table().take(state_triples)[
        classes[1:-1] != Class.EDGE.value
    ]
    return np.append(byte_offsets[np.flatnonzero(is_piece_start)], len(data))


def _next_state(state: State, char_class: Class) -> State:
    if char_class == Class.APOSTROPHE:
        return (
            State.SYMBOL
            if state in (State.SYMBOL, State.QUOTE, State.SPACE)
            else State.QUOTE
        )
    if char_class in (Class.LETTER, Class.STMD, Class.RV, Class.L, Class.E):
        return _CONTRACTION_TRANSITIONS.get((state, char_class), State.WORD)
    return State[char_class.name]


def _begins_piece(prev_state: State, state: State, next_state: State) -> bool:
    whitespace = State.SPACE, State.BLANK
    match state:
        case State.SPACE | State.BLANK:
            return prev_state not in whitespace or next_state not in (
                *whitespace,
                State.EDGE,
            )
        case State.WORD:
            return prev_state not in (
                State.SPACE,
                State.WORD,
                State.QUOTE_RV,
                State.QUOTE_L,
            )
        case State.NUMBER:
            return prev_state not in (State.SPACE, State.NUMBER)
        case State.SYMBOL:
            return prev_state not in (State.SPACE, State.SYMBOL, State.QUOTE)
        case State.QUOTE_RV | State.QUOTE_L:
            return next_state != State.CONTRACTED
    return state == State.QUOTE


def _scan(classes: np.ndarray) -> np.ndarray:
    """Compute the state after each character class with a stride-doubling prefix scan.

    A position is resolved once its composed transition no longer depends on the start state. Two
    doublings resolve every position, since a state depends on at most four code points.
    """
    composition_table, final_states = _transition_monoid()
    function_ids = classes.astype(np.uint16)
    stride = 1
    states = final_states.take(function_ids)
    while len(unresolved := np.flatnonzero(states == len(State))):
        composed = composition_table.take(
            function_ids[unresolved - stride] * len(final_states)
            + function_ids[unresolved]
        )
        function_ids[unresolved], states[unresolved] = composed, final_states.take(
            composed
        )
        stride *= 2
    return states


@cache
def _transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the transition functions of all class sequences, starting with single classes.

    Returns the flattened left-to-right composition table and each function's final state, or
    `len(State)` if that depends on the start state.
    """
    generators = [
        tuple(_next_state(state, char_class) for state in State) for char_class in Class
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(generators)
    for function in functions:
        functions += sorted(
            {compose(function, generator) for generator in generators} - set(functions)
        )
    composition_table = [
        functions.index(compose(*pair)) for pair in product(functions, repeat=2)
    ]
    final_states = [
        targets[0] if len(set(targets)) == 1 else len(State) for targets in functions
    ]
    return np.array(composition_table, np.uint16), np.array(final_states, np.uint8)


@cache
def _boundary_table() -> np.ndarray:
    return np.array([_begins_piece(*states) for states in product(State, repeat=3)])


@cache
def _class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    chars = to_binary_array(
        data, np.append(decode_code_points(data)[1], len(data))
    ).cast(pa.large_string())
    table = np.full(0x110000, Class.SYMBOL, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = Class.NUMBER
    table[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = Class.LETTER
    for char_class, members in _CLASS_MEMBERS.items():
        table[list(members)] = char_class
    return table

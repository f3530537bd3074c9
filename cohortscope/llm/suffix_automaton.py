"""Build the suffix automaton of a reference text and greedily cross-parse other texts with it."""

import numpy as np

# Pads the texts in a batch to equal length. It is never part of a phrase.
PAD_BYTE = 0


def build_automaton(reference: bytes) -> np.ndarray:
    """Return (state, byte, next state) transitions that accept exactly the reference's substrings.

    State 0 is the initial state.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(outgoing)
        link.append(suffix_link)
        length.append(max_length)
        return len(edges) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, length[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = edges[state][byte]
        if length[target] > length[state] + 1:
            clone = add_state(dict(edges[target]), link[target], length[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = link[state]

    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each column of ``byte_matrix``.

    A byte missing from the reference counts as its own phrase. Parsing is vectorized over columns.
    """
    state, byte, target = automaton.T
    alphabet = np.union1d(byte, [PAD_BYTE])
    symbols = np.full(256, len(alphabet), np.int32)
    symbols[alphabet] = np.arange(len(alphabet))
    width = len(alphabet) + 1
    dead_state = target.max(initial=0) + 1

    # Each table entry is twice the next state's row offset, plus 1 if a new phrase begins. When a
    # match cannot be extended, the new phrase takes its first transition from state 0.
    restart = np.full(width, 2 * width * dead_state + 1, np.int32)
    restart[symbols[byte[state == 0]]] = 2 * width * target[state == 0] + 1
    restart[symbols[PAD_BYTE]] = 2 * width * dead_state
    table = np.tile(restart, dead_state + 1)
    table[state * width + symbols[byte]] = 2 * width * target

    entries = np.full(byte_matrix.shape[1], 2 * width * dead_state, np.int32)
    phrase_counts = np.zeros_like(entries)
    for byte_row in byte_matrix:
        entries = table.take((entries >> 1) + symbols.take(byte_row))
        phrase_counts += entries & 1
    return phrase_counts

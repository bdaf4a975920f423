"""A minimal suffix automaton for substring matching, following Blumer et al. (1985)."""

from __future__ import annotations

import numpy as np

from feetrace.llm.workers import concat_ranges


class SuffixAutomaton:
    """A substring index of `reference`, using under two states and three transitions per byte."""

    def __init__(self, reference: bytes) -> None:
        self.size = len(reference)
        transitions = _build_transitions(reference)
        self._degrees = np.fromiter(map(len, transitions), np.int16)
        self._labels = np.fromiter(
            (byte for edges in transitions for byte in edges), np.uint8
        )
        self._targets = np.fromiter(
            (state for edges in transitions for state in edges.values()), np.int32
        )

    def count_phrases(
        self, data: np.ndarray, sizes: np.ndarray, chunk_size: int = 2048
    ) -> np.ndarray:
        """Greedily parse each text into substrings of the reference and return the phrase counts.

        `data` holds the concatenated bytes of the texts. A byte missing from the reference is its
        own phrase. Chunks of `chunk_size` bytes are parsed in lockstep, assuming each starts a new
        phrase, and then corrected at the boundaries, so the counts do not depend on `chunk_size`.
        """
        byte_to_column, table = self._table()
        columns = byte_to_column[data]
        chunk_counts = -(-sizes // chunk_size)
        text_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
        chunk_offsets = chunk_size * concat_ranges(0, chunk_counts)
        starts = (np.cumsum(sizes) - sizes)[text_indices] + chunk_offsets
        lengths = np.minimum(sizes[text_indices] - chunk_offsets, chunk_size)
        phrase_counts, last_states = _count_phrases_vectorized(
            table, columns, starts, lengths
        )

        transitions = memoryview(table)
        for chunk in np.flatnonzero(chunk_offsets).tolist():
            # Once the actual and assumed parses reach the same state, they cannot diverge again.
            actual = int(last_states[chunk - 1])
            assumed = len(table) - 1
            overcount = 0
            for column in memoryview(
                columns[starts[chunk] : starts[chunk] + lengths[chunk]]
            ):
                actual = transitions[abs(actual), column]
                assumed = transitions[abs(assumed), column]
                if actual == assumed:
                    break
                overcount += (assumed < 0) - (actual < 0)
            else:
                last_states[chunk] = abs(actual)
            phrase_counts[chunk] -= overcount
        return np.bincount(text_indices, phrase_counts, len(sizes))

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column mapping and the transition table, indexed by state and column.

        Where a match cannot be extended, the entry is the negated first state of the next phrase.
        The last state extends no match. Column 0 represents all bytes missing from the reference.
        """
        root_edges = slice(self._degrees[0])
        dead_state = len(self._degrees)
        byte_to_column = np.zeros(256, np.int16)
        byte_to_column[self._labels[root_edges]] = np.arange(self._degrees[0]) + 1
        restarts = -np.array([dead_state, *self._targets[root_edges]], np.int32)
        table = np.tile(restarts, (dead_state + 1, 1))
        sources = np.repeat(np.arange(dead_state), self._degrees)
        table[sources, byte_to_column[self._labels]] = self._targets
        return byte_to_column, table


def _count_phrases_vectorized(
    table: np.ndarray, columns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase count and final state for each chunk of `columns`.

    All chunks advance one byte per step, sorted longest first so the active ones form a prefix.
    """
    width = table.shape[1]
    transitions = table.ravel()
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    sorted_starts = starts[order]
    phrase_counts = np.zeros(len(starts), np.int32)
    states = np.full(len(starts), len(table) - 1)
    for step, count in enumerate(active_counts.tolist()):
        next_states = transitions[
            states[:count] * width + columns[step:][sorted_starts[:count]]
        ]
        phrase_counts[:count] += next_states < 0
        states[:count] = np.abs(next_states)
    inverse_order = np.argsort(order)
    return phrase_counts[inverse_order], states[inverse_order]


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's outgoing transitions, keyed by byte. State 0 is the initial state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        depths.append(depths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions

"""A suffix automaton stored in a flat array, for vectorised parsing of thousands of text blocks at once."""

from dataclasses import dataclass

import numpy as np

# UTF-8 uses fewer than 255 byte values, which leaves one code for unseen bytes and one for unused slots.
_UNSEEN, _UNUSED = 0, 255
_DEAD_STATE = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a text.

    A state is an offset into `slots`, and its transition on a byte is stored at `state + codes[byte]`. Each slot packs
    the next state into the high bits and the code into the low byte. A slot with a different code does not belong to
    this state.
    """

    codes: np.ndarray
    slots: np.ndarray
    root: int

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton for a non-empty UTF-8 text."""
        data = np.frombuffer(text, np.uint8)
        counts = np.bincount(data, minlength=256)
        # Frequent bytes get adjacent codes, which keeps the transitions of most states close together.
        codes = np.where(
            counts > 0, np.argsort(np.argsort(-counts, kind="stable")) + 1, _UNSEEN
        ).astype(np.uint8)
        transitions = _build_transitions(codes[data].tolist())

        min_codes = np.array([min(state, default=1) for state in transitions])
        max_codes = np.array([max(state, default=1) for state in transitions])
        order = np.lexsort([max_codes, min_codes])
        offsets = np.empty(len(transitions), np.int64)
        offsets[order] = np.cumsum(
            [1, *np.maximum(max_codes[order][:-1] - min_codes[order][1:] + 1, 1)]
        )
        source = np.repeat(offsets, [len(state) for state in transitions])
        code = np.array([code for state in transitions for code in state])
        target = offsets[[target for state in transitions for target in state.values()]]
        size = int(offsets.max()) + 256
        slots = np.full(size, _UNUSED, np.int32 if size < 1 << 23 else np.int64)
        slots[source + code] = target << 8 | code
        return cls(codes, slots, int(offsets[0]))

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each column of bytes. An unseen byte counts as one phrase."""
        root_slots = self.slots[self.root + np.arange(_UNUSED)]
        restart_states = np.where(
            root_slots & 0xFF == np.arange(_UNUSED), root_slots >> 8, _DEAD_STATE
        )
        states = np.full(blocks.shape[1], _DEAD_STATE, self.slots.dtype)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            codes = self.codes.take(row)
            slots = self.slots.take(states + codes)
            is_mismatch = slots.astype(np.uint8) != codes
            phrase_counts += is_mismatch
            states = np.where(is_mismatch, restart_states.take(codes), slots >> 8)
        return phrase_counts


def _build_transitions(text: list[int]) -> list[dict[int, int]]:
    """Build the transition table of a suffix automaton.

    Uses the online construction of Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if lengths[next_state] == lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_links.append(suffix_links[next_state])
        lengths.append(lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions

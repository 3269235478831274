"""Word-level suffix automaton (Blumer et al., 1985), stored as flat arrays for serialization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import Words

# Upper bound per word: two states and three edges at 12 bytes each, plus one offset.
BYTES_PER_WORD = 68


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts every word n-gram in a set of passages and tracks which repeat."""

    vocabulary: pa.Array
    # Transition table: sorted, bit-packed (state, word) keys and their target states.
    edges: np.ndarray
    targets: np.ndarray
    # Per state: suffix link, longest sequence length and longest repeated suffix length.
    links: np.ndarray
    lengths: np.ndarray
    repeated_lengths: np.ndarray

    @classmethod
    def build(cls, passages: Words, is_repeated: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton. `is_repeated` flags passages that represent multiple occurrences."""
        transitions, links, lengths, prefix_states = _build_states(passages)
        links = np.array(links, np.int32).clip(0)
        lengths = np.array(lengths, np.int32)
        weights = np.repeat(1 + is_repeated, np.diff(passages.offsets))
        is_repeated_state = (
            np.bincount(np.array(prefix_states, np.int64), weights, len(transitions))
            > 1
        )
        is_repeated_state[links] = True

        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        words = np.array(
            [word for outgoing in transitions for word in outgoing], np.int64
        )
        targets = np.array(
            [target for outgoing in transitions for target in outgoing.values()],
            np.int32,
        )
        edges = sources << 32 | words
        order = np.argsort(edges, kind="stable")
        # Append a sentinel edge that never matches, so searchsorted results stay in bounds.
        edges = np.append(edges[order], 2**63 - 1)
        targets = np.pad(targets[order], (0, 1))
        repeated_lengths = np.where(is_repeated_state, lengths, lengths[links])
        return cls(
            passages.vocabulary, edges, targets, links, lengths, repeated_lengths
        )

    def matching_statistics(self, texts: Words) -> np.ndarray:
        """Return the length of the longest repeated sequence ending at each word.

        Matching is vectorized across texts. In each iteration, a text follows the transition for
        its current word, or falls back to the suffix link if there is none.
        """
        vocab_indices = pc.index_in(texts.vocabulary, self.vocabulary)
        words = pc.fill_null(vocab_indices, len(self.vocabulary)).to_numpy()[
            texts.codes
        ]
        statistics = np.zeros(len(words), np.int32)
        pos, end = texts.offsets[:-1], texts.offsets[1:]
        state = match_length = np.zeros_like(pos)
        while (is_active := pos < end).any():
            pos, end, state, match_length = (
                column[is_active] for column in (pos, end, state, match_length)
            )
            edge_key = state.astype(np.int64) << 32 | words[pos]
            edge_index = np.searchsorted(self.edges, edge_key)
            has_edge = self.edges[edge_index] == edge_key
            is_consumed = has_edge | (state == 0)
            state = np.where(has_edge, self.targets[edge_index], self.links[state])
            match_length = np.where(has_edge, match_length + 1, self.lengths[state])
            statistics[pos] = np.minimum(match_length, self.repeated_lengths[state])
            pos = pos + is_consumed
        return statistics


def _build_states(
    passages: Words,
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return per-state transitions, suffix links and lengths, and the end state of each prefix."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    prefix_states = []
    words = passages.codes.tolist()
    offsets = passages.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        last = 0
        for word in words[start:end]:
            state, new_state = last, 0
            if word not in transitions[state]:
                new_state = len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = new_state
                    state = links[state]
            if state >= 0:
                last = target = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    last = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = last
                    while state >= 0 and transitions[state].get(word) == target:
                        transitions[state][word] = last
                        state = links[state]
                if new_state:
                    links[new_state] = last
            last = new_state or last
            prefix_states.append(last)
    return transitions, links, lengths, prefix_states

"""Fuzzy matching of words against a lexicon by edit distance.

Each word is a Levenshtein automaton, simulated with one bit per state (Wu and Manber, 1992). All
automata traverse the lexicon's trie together, and each is pruned from a branch once it has no
active states, so most word-term pairs are never compared.

Allowing the full edit budget from the root would let every word enter every branch. But one end of
a misspelling is always nearly correct, so a second trie holds the reversed terms, and each trie
allows fewer edits near its root (Mihov and Schulz, 2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from tallyflow.llm.arrays import concat_ranges

MAX_TERM_LETTERS = 60
# Length of the term suffix that the backward search must match exactly.
_TAIL_LETTERS = 3


def allowed_edits(term: str) -> int:
    """Return the term's edit budget. Short terms get none, to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    # Index of the term that ends here, and the largest edit budget of any term at this node.
    term: int | None = None
    edits: int = 0

    def add(self, term: int, letters: str, edit_budgets: Sequence[int]) -> None:
        node = self
        for letter, budget in zip(letters, edit_budgets, strict=True):
            node = node.children.setdefault(letter, _Node())
            node.edits = max(node.edits, budget)
        if node.term is None:
            node.term = term


class LexiconTrie:
    """A fuzzy lookup index over terms of 1 to `MAX_TERM_LETTERS` letters."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        self._terms = terms
        self._forward = _Node()
        self._backward = _Node()
        self._alphabet = sorted(set("".join(terms)))
        for term_id, term in enumerate(terms):
            edits = allowed_edits(term)
            suffix_len = min(len(term), _TAIL_LETTERS)
            prefix_len = len(term) - suffix_len
            # Either the suffix matches exactly, or the prefix has at most `edits - 1` edits.
            self._backward.add(
                term_id, term[::-1], [0] * suffix_len + [edits] * prefix_len
            )
            if edits:
                self._forward.add(
                    term_id, term, [edits - 1] * prefix_len + [edits] * suffix_len
                )

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest term and the edit distance for each word.

        The index is -1 if no term matches within its edit budget. Ties go to the term listed first.
        """
        n_terms = len(self._terms)
        max_edits = max(map(allowed_edits, self._terms), default=0)
        max_length = max(map(len, self._terms), default=0) + max_edits
        dtype = np.min_scalar_type(1 << max_length)
        lengths = np.fromiter(map(len, words), np.int64)
        rows = np.flatnonzero(lengths <= max_length)
        accept_masks = dtype.type(1) << lengths.clip(max=max_length).astype(dtype)
        # Matches are encoded as `edits * n_terms + term_id`, so the minimum is the best match.
        no_match = (max_edits + 1) * max(n_terms, 1)
        best = np.full(len(words), no_match)

        masks_by_direction = self._positions(words, lengths, rows, dtype)
        for root, letter_masks in zip(
            (self._forward, self._backward), masks_by_direction
        ):
            for term_id, active, states in _walk_trie(
                root, letter_masks, rows, np.ones(len(rows), dtype)
            ):
                for edits in range(allowed_edits(self._terms[term_id]) + 1):
                    accepted = active[states[edits] & accept_masks[active] != 0]
                    best[accepted] = np.minimum(
                        best[accepted], edits * n_terms + term_id
                    )
        edits, term_ids = np.divmod(best, max(n_terms, 1))
        return np.where(best < no_match, term_ids, -1), edits

    def _positions(
        self,
        words: Sequence[str],
        lengths: np.ndarray,
        rows: np.ndarray,
        dtype: np.dtype,
    ) -> Iterator[dict[str, np.ndarray]]:
        """Build a bitmask per lexicon letter and word, marking prefixes that end with the letter.

        Yields the masks for the words at `rows`, then the masks for the same words reversed.
        """
        letter_ids = np.zeros(0x110000, np.int64)
        letter_ids[list(map(ord, self._alphabet))] = np.arange(
            1, len(self._alphabet) + 1
        )
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        word_ids = np.repeat(rows, lengths[rows])
        positions = concat_ranges(starts[rows], lengths[rows])
        flat_indices = letter_ids[code_points[positions]] * len(words) + word_ids
        offsets = positions - starts[word_ids]
        for prefix_lengths in (offsets + 1, lengths[word_ids] - offsets):
            masks = np.zeros((len(self._alphabet) + 1, len(words)), dtype)
            np.add.at(
                masks.reshape(-1),
                flat_indices,
                dtype.type(1) << prefix_lengths.astype(dtype),
            )
            yield dict(zip(self._alphabet, masks[1:]))


def _walk_trie(
    root: _Node,
    letter_masks: dict[str, np.ndarray],
    rows: np.ndarray,
    initial_state: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield each reachable term's index, with the rows and states of the automata that reach it.

    Bit `i` of `states[e]` is set if the path is within `e` edits of a word's first `i` letters.
    """
    stack = [(root, rows, [initial_state])]
    while stack:
        node, rows, states = stack.pop()
        if node.term is not None:
            yield node.term, rows, states
        for letter, child in node.children.items():
            while len(states) <= child.edits:
                states.append(states[-1] | states[-1] << 1)
            mask = letter_masks[letter][rows]
            next_states = [states[0] << 1 & mask]
            for fewer_edits, same_edits in zip(states, states[1 : child.edits + 1]):
                next_states.append(
                    same_edits << 1 & mask
                    | fewer_edits
                    | (fewer_edits | next_states[-1]) << 1
                )
            (active,) = (next_states[-1] != 0).nonzero()
            if len(active):
                stack.append(
                    (child, rows[active], [state[active] for state in next_states])
                )

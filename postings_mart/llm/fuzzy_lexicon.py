"""Fuzzy matching of lexicon terms by intersecting Levenshtein automata with a trie.

Each word has a nondeterministic Levenshtein automaton, stored as one bit vector per edit count (Wu and Manber,
1992): bit n of vector e is set if the letters read so far are within e edits of the word's first n letters. The
trie is traversed once, advancing the automata of all words together, and a word is pruned as soon as it can no
longer match any term below the current node. Transposing two adjacent letters counts as one edit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

from postings_mart.llm.common.ragged import Ragged

MAX_EDITS = 2
MAX_TERM_LETTERS = 28
_STATE_BITS = 32


@dataclass(frozen=True)
class Term:
    """A lexicon entry that matches a whole word, or a word prefix if `is_stem` is set."""

    letters: str
    is_stem: bool = False

    def __post_init__(self) -> None:
        if not 1 <= len(self.letters) <= MAX_TERM_LETTERS:
            raise ValueError(
                f"a term has 1 to {MAX_TERM_LETTERS} letters: {self.letters!r}"
            )

    def __str__(self) -> str:
        return self.letters + "-" * self.is_stem

    @property
    def max_edits(self) -> int:
        """Maximum edit distance for a match. Short terms allow fewer edits to limit false positives."""
        return 0 if len(self.letters) < 4 else 1 if len(self.letters) < 8 else MAX_EDITS


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending_here: list[int] = field(default_factory=list)
    max_edits: int = 0


def _advance_states(
    states: np.ndarray, transpositions: np.ndarray, letter_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one letter of the term and return the new states and pending transpositions.

    A match is free; an insertion, substitution, deletion or transposition costs one edit. `transpositions` holds
    the states in which the previous letter matched one position late.
    """
    next_states = states << 1 & letter_masks
    next_states[1:] |= transpositions[: len(states) - 1] & letter_masks << 1
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states, states[:-1] << 2 & letter_masks


class FuzzyLexicon:
    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        self._root = _Node()
        for term_id, term in enumerate(self.terms):
            node = self._root
            for letter in term.letters:
                node = node.children.setdefault(ord(letter), _Node())
                node.max_edits = max(node.max_edits, term.max_edits)
            node.ending_here.append(term_id)

    def match(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term (-1 if none matches) and its edit distance for each word.

        `words` holds code points. Ties go to the earlier term.
        """
        positions = np.arange(len(words.values)) - words.offsets[words.owners] + 1
        position_bits = (1 << np.minimum(positions, _STATE_BITS)).astype(np.uint32)
        word_end_bits = (1 << np.minimum(words.lengths, _STATE_BITS)).astype(np.uint32)

        @lru_cache(maxsize=64)
        def get_letter_masks(letter: int) -> np.ndarray:
            indices = np.flatnonzero(words.values == letter)
            return np.bincount(
                words.owners[indices], position_bits[indices], len(words)
            ).astype(np.uint32)

        scale = len(self.terms) + 1
        best_matches = np.full(len(words), (MAX_EDITS + 1) * scale)
        initial_states = np.array(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint32
        )
        initial_states = initial_states.repeat(len(words), axis=1)
        stack = [
            (
                self._root,
                np.arange(len(words)),
                initial_states,
                np.zeros_like(initial_states[1:]),
            )
        ]
        while stack:
            node, active_words, states, transpositions = stack.pop()
            for term_id in node.ending_here:
                term = self.terms[term_id]
                for edits, state in enumerate(states[: term.max_edits + 1]):
                    accepted = active_words[
                        (state if term.is_stem else state & word_end_bits[active_words])
                        > 0
                    ]
                    best_matches[accepted] = np.minimum(
                        best_matches[accepted], edits * scale + term_id
                    )
            for letter, child in node.children.items():
                next_states, next_transpositions = _advance_states(
                    states[: child.max_edits + 1],
                    transpositions,
                    get_letter_masks(letter).take(active_words),
                )
                still_active = np.flatnonzero(next_states[-1] > 0)
                if len(still_active):
                    stack.append(
                        (
                            child,
                            *(
                                array.take(still_active, axis=-1)
                                for array in (
                                    active_words,
                                    next_states,
                                    next_transpositions,
                                )
                            ),
                        )
                    )
        edits, term_ids = np.divmod(best_matches, scale)
        return np.where(edits <= MAX_EDITS, term_ids, -1), edits

"""Fuzzy matching of words against a lexicon, with one table lookup per character.

A Levenshtein automaton is intersected with a trie of all terms. Each state of the intersection maps
trie nodes to their edit distance from the input read so far. States and transitions are built
lazily and cached, so once they exist, lookup cost is independent of both the lexicon size and the
maximum edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

_MAX_STATES = 2**16


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms get less, as they resemble many words."""
    return min(len(term) // 4, 2)


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term_index: int | None = None
    most_edits_below: int = 0


@dataclass(eq=False, slots=True)
class _AutomatonState:
    edits: frozenset[tuple[_TrieNode, int]]
    accepted: tuple[str, int] | None
    following: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyLexicon:
    """A set of terms, each matching any word within an edit distance of ``max_edits_fn(term)``."""

    def __init__(
        self, terms: Sequence[str], max_edits_fn: Callable[[str], int] = allowed_edits
    ):
        self._terms = terms
        self._edits_for = max_edits_fn
        self._root = _TrieNode()
        for index, term in enumerate(terms):
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.most_edits_below = max(node.most_edits_below, max_edits_fn(term))
            path[-1].term_index = index
        self._forget_states()

    def nearest(self, word: str) -> tuple[str, int] | None:
        """Return the closest matching term and its edit distance, or None. Earlier terms win ties."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._add_transition(state, char)
            if not state.edits:
                return None
        return state.accepted

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _add_transition(self, state: _AutomatonState, char: str) -> _AutomatonState:
        insertions = [(node, edits + 1) for node, edits in state.edits]
        matches_or_substitutions = [
            (child, edits + (label != char))
            for node, edits in state.edits
            for label, child in node.children.items()
        ]
        next_state = state.following[char] = self._state(
            insertions + matches_or_substitutions
        )
        return next_state

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for ``frontier``, adding deletions and pruning nodes that cannot match."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.most_edits_below + 1):
                min_edits[node] = edits
                if edits < node.most_edits_below:
                    frontier.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        key = frozenset(min_edits.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(key, self._best_term(key))
        return self._states[key]

    def _best_term(
        self, node_edits: Iterable[tuple[_TrieNode, int]]
    ) -> tuple[str, int] | None:
        terminals = sorted(
            (n, node.term_index)
            for node, n in node_edits
            if node.term_index is not None
        )
        matches = ((self._terms[index], edits) for edits, index in terminals)
        return next(
            (match for match in matches if match[1] <= self._edits_for(match[0])), None
        )

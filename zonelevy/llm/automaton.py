"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Construction starts from a
single state with one self-loop per symbol, which accepts any input. Each merge ``u v -> uv``, in order, then adds:

- for every transition ``u``, a transition ``uv`` from the same source to the target of ``v``;
- a new target state for the ``u`` transitions, copied from the old one without its ``v`` transition.

Exactly one path matches a given word, and its transition labels are the word's tokens.

Transitions with the same label share a target, so the table stores only one target per label and, per state, the
labels with no transition. These compress to a few ranges, because each token is numbered next to the later tokens
that extend it on the right.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from zonelevy.llm.ragged import Ragged, offsets_from_lengths

NONE = -1
# Longer words are encoded individually; otherwise a single word would incur the per-step overhead of a whole batch.
LONG_WORD_THRESHOLD = 256


def _add_missing_range(missing: array, start: int, end: int) -> array:
    """Return a new state by merging ``[start, end)`` into the sorted bounds of a state's missing label ranges."""
    first = bisect_left(missing, start)
    last = bisect_right(missing, end)
    return (
        missing[:first]
        + array("i", [start][first % 2 :] + [end][last % 2 :])
        + missing[last:]
    )


class TokenAutomaton:
    """A BPE DFA. Tokens ``0`` to ``n_symbols - 1`` are base symbols; merge ``i`` creates token ``n_symbols + i``."""

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        self.n_symbols = n_symbols
        self.n_tokens = n_symbols + len(merges)
        subtree_sizes = [1] * self.n_tokens
        for token in reversed(range(n_symbols, self.n_tokens)):
            subtree_sizes[merges[token - n_symbols][0]] += subtree_sizes[token]
        # A token's label is `low`; the labels up to `high` are reserved for later tokens that extend it.
        offsets = offsets_from_lengths(subtree_sizes[:n_symbols]).tolist()
        low, high = offsets[:-1], offsets[1:]
        start_state = array("i")
        targets = [start_state] * n_symbols
        expansions = [(symbol,) for symbol in range(n_symbols)]

        for token, (left, right) in enumerate(merges, n_symbols):
            can_merge = (
                expansions[left]
                and expansions[right]
                and not bisect_right(targets[left], low[right]) % 2
            )
            expansions.append(expansions[left] + expansions[right] if can_merge else ())
            targets.append(targets[right])
            if can_merge:
                targets[left] = _add_missing_range(
                    targets[left], low[right], high[right]
                )
            high.append(high[left])
            high[left] -= subtree_sizes[token]
            low.append(high[left])

        states = {start_state.tobytes(): 0}
        self._target = np.array(
            [states.setdefault(state.tobytes(), len(states)) for state in targets],
            np.int64,
        )
        self._label = np.array(low, np.int64)
        self._length = np.array([len(expansion) for expansion in expansions], np.int64)
        # A merge of tokens that can never be adjacent adds no transition.
        self._target[self._length == 0] = NONE
        missing = (
            np.frombuffer(state, np.intc) + np.int64(index * self.n_tokens)
            for state, index in states.items()
        )
        self._missing = np.concatenate(list(missing))
        self._index_labels(expansions)

    def _index_labels(self, expansions: list[tuple[int, ...]]) -> None:
        """Build a trie of transition labels, used to find the tokens that match a word's next symbols."""
        edges, tokens = {}, {}
        for token, expansion in enumerate(expansions):
            node = 0
            for symbol in expansion:
                node = edges.setdefault(node * self.n_symbols + symbol, len(edges) + 1)
            tokens[node] = token
        self._trie_steps = pd.Index(np.fromiter(edges, np.int64))
        self._trie_token = np.full(len(edges) + 1, NONE)
        self._trie_token[list(tokens)] = list(tokens.values())

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or ``NONE`` if undefined. State 0 is the start state."""
        is_missing = (
            np.searchsorted(
                self._missing, states * self.n_tokens + self._label[tokens], "right"
            )
            % 2
        )
        return np.where(is_missing, NONE, self._target[tokens])

    @cached_property
    def _trie(self) -> dict[int, int]:
        return {edge: node for node, edge in enumerate(self._trie_steps.tolist(), 1)}

    def _path(self, word: list[int]) -> list[int]:
        """Tokenize one word by depth-first search, trying the longest match first.

        Each prefix has a unique path, so no position is visited twice and the search runs in linear time.
        """
        trie = self._trie
        tokens, label, target, missing = map(
            memoryview, (self._trie_token, self._label, self._target, self._missing)
        )
        path, stack, start, state = [], [], 0, 0
        while start < len(word):
            node = 0
            for pos in range(start, len(word)):
                if not (node := trie.get(node * self.n_symbols + word[pos])):
                    break
                token = tokens[node]
                if (
                    token != NONE
                    and not bisect_right(missing, state * self.n_tokens + label[token])
                    % 2
                ):
                    stack.append((len(path), token, pos + 1))
            depth, token, start = stack.pop()
            path[depth:], state = [token], target[token]
        return path

    def encode(self, words: Ragged) -> Ragged:
        """Return the tokens of each word, given as a sequence of symbols."""
        is_long = words.lengths > LONG_WORD_THRESHOLD
        if not is_long.any():
            return self._paths(words)
        long = np.flatnonzero(is_long)
        short = np.flatnonzero(~is_long)
        long_paths = [
            self._path(words.values[words.bounds[row] : words.bounds[row + 1]].tolist())
            for row in long
        ]
        paths = self._paths(words.take(short)).followed_by(
            Ragged.of_lists(long_paths, np.int64)
        )
        return paths.take(np.argsort(np.concatenate([short, long])))

    def _paths(self, words: Ragged) -> Ragged:
        """Tokenize a batch of short words with vectorized operations.

        All words advance one symbol per iteration. Each prefix also has a unique path, so it is enough to track
        partially matched labels and record the single transition that ends at each position.
        """
        token_ending_at = np.zeros(len(words.values), np.int64)
        is_last = np.zeros(len(words.values), bool)
        non_empty = np.flatnonzero(words.lengths)
        is_last[words.bounds[non_empty + 1] - 1] = True

        pos = words.bounds[non_empty]
        nodes = sources = np.zeros(len(pos), np.int64)
        while len(pos):
            nodes = (
                self._trie_steps.get_indexer(nodes * self.n_symbols + words.values[pos])
                + 1
            )
            matched = np.flatnonzero((nodes > 0) & (self._trie_token[nodes] != NONE))
            targets = self.step(sources[matched], self._trie_token[nodes[matched]])
            accepted = matched[targets != NONE]
            targets = targets[targets != NONE]
            token_ending_at[pos[accepted]] = self._trie_token[nodes[accepted]]
            has_next = ~is_last[pos]
            can_extend = has_next & (nodes > 0)
            starts_token = has_next[accepted]
            pos = np.concatenate([pos[can_extend], pos[accepted[starts_token]]]) + 1
            sources = np.concatenate([sources[can_extend], targets[starts_token]])
            nodes = np.concatenate(
                [nodes[can_extend], np.zeros(np.count_nonzero(starts_token), np.int64)]
            )

        on_path = np.zeros(len(words.values), bool)
        starts = words.bounds[non_empty]
        pos = words.bounds[non_empty + 1] - 1
        while len(pos):
            on_path[pos] = True
            pos = pos - self._length[token_ending_at[pos]]
            starts, pos = starts[pos >= starts], pos[pos >= starts]
        return words.holding(token_ending_at).where(on_path)

"""A minimal acyclic automaton that maps frequent words to their token ids.

Words share prefixes and suffixes: two states with the same continuations are one state.
Each transition carries how many accepted words sort before the ones behind it, so summing
these numbers along a word's path gives the word's rank, and the rank finds its ids in one
array. The whole automaton is a single flat integer array, so a worker maps the file into
memory instead of loading a dictionary of its own.
"""

from __future__ import annotations

import numpy as np

MAX_WORD_BYTES = 32


def build_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Compile word -> ids into the flat array that :class:`WordLexicon` reads.

    Words must be non-empty and at most ``MAX_WORD_BYTES`` long; an empty dictionary is fine.
    """
    words = sorted(entries)
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    known: dict[tuple, int] = {}

    def settle(node: list) -> int:
        """The one state with this node's continuations."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append((node[0], node[1]))
        return known[key]

    path: list[list] = [[False, []]]
    previous = b""

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            child = settle(path.pop())
            path[-1][1].append((previous[len(path) - 1], child))

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        fold(shared)
        previous = word
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
    fold(0)
    root = settle(path[0])

    below = np.zeros(len(states), np.int64)  # words accepted from each state on
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):  # children are settled before parents
        before = int(final)
        for byte, child in edges:
            keys.append(state * 256 + byte)
            targets.append(child)
            skips.append(before)
            before += below[child]
        below[state] = before
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    final = np.array([f for f, _ in states], np.int64)
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = [i for w in words for i in entries[w]]
    head = [root, len(states), len(keys), len(words), len(ids)]
    parts = [head, final, np.array(keys, np.int64)[order], np.array(targets, np.int64)[order],
             np.array(skips, np.int64)[order], starts, ids]
    return np.concatenate([np.asarray(p, np.int64) for p in parts])


class WordLexicon:
    """Looks up many words at once in an array made by :func:`build_lexicon`."""

    def __init__(self, flat: np.ndarray):
        self.root, n_states, n_edges, n_words, n_ids = (int(x) for x in flat[:5])
        cuts = np.cumsum([5, n_states, n_edges, n_edges, n_edges, n_words + 1, n_ids])
        self.final, self.keys, self.targets, self.skips, self.starts, self.ids = (
            flat[a:b] for a, b in zip(cuts, cuts[1:]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Token ids of each word as little-endian unsigned 32-bit numbers; None if unknown."""
        found: list[bytes | None] = [None] * len(words)
        fits = [i for i, w in enumerate(words) if 0 < len(w) <= MAX_WORD_BYTES]
        if not fits or not len(self.keys):
            return found
        letters = np.array([words[i] for i in fits], f"S{MAX_WORD_BYTES}")
        letters = letters.view(np.uint8).reshape(len(fits), MAX_WORD_BYTES)
        length = np.array([len(words[i]) for i in fits])
        state = np.full(len(fits), self.root)
        rank = np.zeros(len(fits), np.int64)
        alive = np.arange(len(fits))
        for depth in range(int(length.max())):
            at = alive[length[alive] > depth]
            key = state[at] * 256 + letters[at, depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            state[at[~hit]] = -1
            state[at[hit]] = self.targets[edge[hit]]
            rank[at[hit]] += self.skips[edge[hit]]
            alive = np.concatenate([alive[length[alive] <= depth], at[hit]])
        for i in alive[self.final[state[alive]] == 1]:
            ids = self.ids[self.starts[rank[i]]:self.starts[rank[i] + 1]]
            found[fits[i]] = ids.astype("<u4").tobytes()
        return found

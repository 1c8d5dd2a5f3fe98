"""Vectorized lookup of the tokens that end at given offsets in a byte array."""

import numpy as np
import pandas as pd

# Sentinel placed before each piece in a byte array, so that no token spans two pieces.
BOUNDARY = 256
NO_TOKEN = -1


class TokenSuffixTrie:
    """A trie over the vocabulary, keyed by token bytes in reverse order.

    Indexed by token id, ``sizes`` holds the byte length and ``shorter`` the longest proper suffix token.
    """

    def __init__(self, ids: dict[str, int]):
        nodes, edges, longest = {"": 0}, [], [NO_TOKEN]
        self.sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self.shorter = np.full(len(self.sizes), NO_TOKEN)
        for token, token_id in ids.items():
            for suffix in (token[start:] for start in reversed(range(len(token)))):
                if suffix not in nodes:
                    parent, nodes[suffix] = nodes[suffix[1:]], len(nodes)
                    edges.append(_edge_key(parent, ord(suffix[0])))
                    longest.append(ids.get(suffix, longest[parent]))
            self.sizes[token_id], self.shorter[token_id] = (
                len(token),
                longest[nodes[token[1:]]],
            )
        self._edges = pd.Index(edges)
        self._longest = np.array(longest)

    def longest_at(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the id of the longest token whose last byte is at each offset in ``ends``."""
        nodes = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        depth = 0
        while len(active):
            edges = self._edges.get_indexer(
                _edge_key(nodes[active], data[ends[active] - depth])
            )
            active, depth = active[edges >= 0], depth + 1
            nodes[active] = edges[edges >= 0] + 1
        return self._longest[nodes]


def _edge_key(node, byte):
    return node * (BOUNDARY + 1) + byte

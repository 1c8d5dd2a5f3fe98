"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one. Each prefix of
a piece therefore has exactly one valid last token: the one that ends there and can follow the last
token of the preceding prefix. The table of last tokens gives the encoding and token count of every
prefix, and can be extended incrementally as bytes are appended.

Bytes are represented as Latin-1 strings throughout, one character per byte.
"""

import base64
import json
import os
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field, fields
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from platelot.llm.token_endings import NO_TOKEN, TokenSuffixTrie

# Pre-tokenizes text into pieces that are encoded separately: contractions, words, numbers, other
# symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Sentinel for the last token of the empty prefix.
START = -1

# Bytes that tokenizer.json stores unchanged. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BoundedCache(dict):
    """A dict that computes missing values and is cleared once total weight exceeds ``capacity``."""

    def __init__(
        self, compute: Callable, capacity: int, weigher: Callable = lambda key: 1
    ):
        self.compute = compute
        self.capacity = capacity
        self.weigh = weigher
        self.load = 0

    def __missing__(self, key: Hashable):
        if self.load > self.capacity:
            self.clear()
            self.load = 0
        self.load += self.weigh(key)
        value = self[key] = self.compute(key)
        return value


def create_piece_cache(compute: Callable[[str], object]) -> BoundedCache:
    """Create a cache keyed by piece and limited to about 50 MB."""
    return BoundedCache(compute, 50 << 20, lambda piece: 150 + 5 * len(piece))


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary with lookup tables that are built lazily on each worker.

    Without ``merges``, a pair's rank is the id of the merged token, as in a tiktoken rank file.
    With ``whole_pieces``, a piece in the vocabulary is one token even if no merges produce it.
    """

    ids: dict[str, int]
    merges: dict[tuple[str, str], int] | None = None
    special: dict[str, int] = field(default_factory=dict)
    whole_pieces: bool = True

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` or ``.json`` file in ``directory`` (default ``$TOKENIZER_DIR``)."""
        content = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        if filename.endswith(".json"):
            return cls._from_json(json.loads(content))
        lines = map(bytes.split, content.splitlines())
        return cls(
            {
                base64.b64decode(token).decode("latin-1"): int(rank)
                for token, rank in lines
            }
        )

    @classmethod
    def _from_json(cls, config: dict) -> "Tokenizer":
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or config.get("normalizer")
            or not is_standard
        ):
            raise ValueError(
                "expected byte-level BPE without a normalizer or a prefix space"
            )
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        to_bytes = dict(enumerate(non_printable, 0x100))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token.translate(to_bytes): token_id
                for token, token_id in model["vocab"].items()
            },
            {
                (a.translate(to_bytes), b.translate(to_bytes)): rank
                for rank, (a, b) in enumerate(pairs)
            },
            {added["content"]: added["id"] for added in config.get("added_tokens", [])},
            model.get("ignore_merges", False),
        )

    def __reduce__(self):
        """Pickle only the dataclass fields, so cached tables are not sent to executors."""
        return type(self), tuple(getattr(self, f.name) for f in fields(self))

    @cached_property
    def spellings(self) -> dict[int, str]:
        """Mapping from token id to bytes. ``START`` maps to the empty string."""
        special = {
            token_id: to_byte_string(text) for text, token_id in self.special.items()
        }
        return {
            START: "",
            **{token_id: token for token, token_id in self.ids.items()},
            **special,
        }

    @cached_property
    def longest_token(self) -> int:
        """The byte length of the longest ordinary token."""
        return max(map(len, self.ids))

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces. Each special token becomes its own piece."""
        if not any(special_token in text for special_token in self.special):
            return SPLIT_PATTERN.findall(text, concurrent=False)
        pieces = []
        for part in regex.split(r"(\L<markers>)", text, markers=list(self.special)):
            pieces += [part] if part in self.special else SPLIT_PATTERN.findall(part)
        return pieces

    def extend(self, last_tokens: list[int], data: str) -> list[int]:
        """Extend the per-prefix last-token table (initially ``[START]``) to cover ``data``."""
        may_follow = self.may_follow
        position = len(last_tokens) - 1
        if position < len(data):
            for end, (token, size) in self._endings.iter(
                data, max(position - self.longest_token, 0)
            ):
                if end == position and may_follow[last_tokens[-size], token]:
                    last_tokens.append(token)
                    position += 1
        return last_tokens

    def count_along(self, last_tokens: list[int]) -> list[int]:
        """Compute the token count of each prefix from the last-token table."""
        counts, token_bytes = [0], self.spellings
        for token in last_tokens[1:]:
            counts.append(counts[-len(token_bytes[token])] + 1)
        return counts

    def whole_tokens(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the id of each piece that maps to one token without merging, else ``NO_TOKEN``."""
        token_bytes, ids = self._taken_whole
        return ids.take(pc.index_in(pieces, token_bytes)).fill_null(NO_TOKEN).to_numpy()

    @cached_property
    def may_follow(self) -> BoundedCache:
        """Cache of whether a pair of token ids can be adjacent in an encoding."""
        return BoundedCache(self._is_own_encoding, 300_000)

    @cached_property
    def token_endings(self) -> TokenSuffixTrie:
        """Suffix trie of the vocabulary, used to extend prefix tables in batches."""
        return TokenSuffixTrie(self.ids)

    @cached_property
    def _taken_whole(self) -> tuple[pa.Array, pa.Array]:
        ids = [
            *self.special.values(),
            *(self.ids.values() if self.whole_pieces else ()),
        ]
        token_bytes = [self.spellings[token].encode("latin-1") for token in ids]
        return pa.array(token_bytes, pa.binary()), pa.array(ids, pa.int32())

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, token_id in self.ids.items():
            automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        return automaton

    def _is_own_encoding(self, pair: tuple[int, int]) -> bool:
        """Check whether merging two tokens' bytes, lowest rank first, yields the same pair."""
        tokens = [self.spellings[token] for token in pair if token != START]
        parts = list("".join(tokens))
        while len(parts) > 1:
            if self.merges is None:
                ranks = [
                    self.ids.get(left + right, inf) for left, right in pairwise(parts)
                ]
            else:
                ranks = [self.merges.get(bigram, inf) for bigram in pairwise(parts)]
            i = ranks.index(min(ranks))
            if ranks[i] == inf:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens


def to_byte_string(text: str) -> str:
    """Return the UTF-8 bytes of ``text`` as a Latin-1 string, one character per byte."""
    return text if text.isascii() else text.encode().decode("latin-1")

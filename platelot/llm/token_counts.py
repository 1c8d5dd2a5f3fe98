"""Exact token counts for texts and all their prefixes, without re-encoding.

A prefix's count is what the tokenizer would return if the text ended there. Counts are not
monotonic, because a partial word often takes more tokens than the full word.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, left, transform, when
from pyspark.sql.types import ArrayType, DataType

from platelot.llm.batches import sliced_udf, sanitize_text, with_struct_fields
from platelot.llm.prefix_tables import PrefixTables
from platelot.llm.tokenizer import (
    START,
    BoundedCache,
    Tokenizer,
    to_byte_string,
    create_piece_cache,
)
from platelot.schemas import INT, LONG, build_schema

TOKEN_BUDGET = 1024
TOKEN_COUNTS_SCHEMA = build_schema(n_tokens=LONG, fit_chars=LONG, fit_tokens=LONG)

# Truncating this close to the start of a piece can change pre-tokenization, e.g. "'ll" to "'l".
_LOOKAHEAD_CHARS = 2


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Add ``n_tokens`` for each ``text`` and the size of its longest prefix within ``budget``.

    ``fit_chars`` is the length of that prefix in characters and ``fit_tokens`` its token count.
    A special token's string counts as that token. Null or empty text yields zeros.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")

    def summarize_counts(counts: PrefixCounts) -> tuple[int, int, int]:
        fit_chars = counts.longest_within(budget)
        return counts.total, fit_chars, counts.at(fit_chars)

    return with_struct_fields(
        docs,
        _map_prefix_counts(docs, tokenizer, summarize_counts, TOKEN_COUNTS_SCHEMA),
        TOKEN_COUNTS_SCHEMA,
    )


def truncate_to_budget(docs: DataFrame, tokenizer: Tokenizer, budget: int) -> DataFrame:
    """Truncate ``text`` to its longest prefix of at most ``budget`` tokens. Null becomes empty."""
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    fit_chars = _map_prefix_counts(
        docs, tokenizer, lambda counts: counts.longest_within(budget), INT
    )
    return docs.withColumn("text", left(sanitize_text("text"), fit_chars))


def with_prefix_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of the first ``n`` characters.

    Once stored, ``longest_prefix_within`` can query it for any budget without a tokenizer.
    """

    def list_counts(counts: PrefixCounts) -> list[int]:
        return list(map(counts.at, range(len(counts.text) + 1)))

    return docs.withColumn(
        "prefix_tokens",
        _map_prefix_counts(docs, tokenizer, list_counts, ArrayType(INT)),
    )


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    return array_max(
        transform(prefix_tokens, lambda count, n: when(count <= budget, n))
    )


@dataclass(frozen=True)
class PrefixCountCache:
    """Per-worker cache of prefix token counts, keyed by pre-tokenized piece."""

    tokenizer: Tokenizer

    def of_texts(self, texts: list[str]) -> Iterator["PrefixCounts"]:
        """Yield the prefix counts of each text, processing all their pieces in one batch."""
        split_texts = list(map(self.tokenizer.split, texts))
        piece_counts = PrefixTables(self.tokenizer, split_texts).piece_counts()
        for i, (text, pieces) in enumerate(zip(texts, split_texts)):
            yield PrefixCounts(text, pieces, piece_counts[i].tolist(), self)

    @cached_property
    def tables(self) -> BoundedCache:
        """Token counts for each piece being truncated, indexed by prefix length in characters."""
        return create_piece_cache(self._tabulate)

    def _tabulate(self, piece: str) -> array:
        tokenizer = self.tokenizer
        piece_bytes = to_byte_string(piece)
        if piece in tokenizer.special:
            return array("I", [1])
        counts = tokenizer.count_along(tokenizer.extend([START], piece_bytes))
        if tokenizer.whole_pieces:
            for size in range(1, min(len(piece_bytes), tokenizer.longest_token) + 1):
                counts[size] = (
                    1 if piece_bytes[:size] in tokenizer.ids else counts[size]
                )
        if len(piece_bytes) > len(piece):
            char_ends = accumulate(map(len, map(str.encode, piece)), initial=0)
            counts = [counts[end] for end in char_ends]
        return array("I", counts)


class PrefixCounts:
    """Token counts for every prefix of a text, summed over complete pieces plus a partial one."""

    def __init__(
        self, text: str, pieces: list[str], sizes: list[int], cache: PrefixCountCache
    ):
        self.text = text
        self.tokenizer = cache.tokenizer
        self.tables = cache.tables
        self.pieces = pieces
        self.sizes = sizes
        self.total = sum(sizes)

    def at(self, num_chars: int) -> int:
        """Return the token count of ``text[:num_chars]``."""
        if num_chars in (0, len(self.text)):
            return self.total if num_chars else 0
        piece_idx = bisect_left(self._starts, num_chars) - 1
        piece = self.pieces[piece_idx]
        offset = num_chars - self._starts[piece_idx]
        if offset > _LOOKAHEAD_CHARS and piece not in self.tokenizer.special:
            return self._before[piece_idx] + self.tables[piece][offset]
        resplit_idx = max(piece_idx - 1, 0)
        tail = self.tokenizer.split(self.text[self._starts[resplit_idx] : num_chars])
        return self._before[resplit_idx] + sum(self.tables[part][-1] for part in tail)

    def longest_within(self, budget: int) -> int:
        """Return the character length of the longest prefix with at most ``budget`` tokens."""
        if self.total <= budget:
            return len(self.text)
        # Also search the piece after the one that exceeds the budget: truncation may merge the two.
        end_idx = min(bisect_right(self._before, budget) + 1, len(self.pieces))
        return next(
            n for n in range(self._starts[end_idx], -1, -1) if self.at(n) <= budget
        )

    @cached_property
    def _starts(self) -> list[int]:
        return list(accumulate(map(len, self.pieces), initial=0))

    @cached_property
    def _before(self) -> list[int]:
        return list(accumulate(self.sizes, initial=0))


def _map_prefix_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    func: Callable[[PrefixCounts], object],
    return_type: DataType,
) -> Column:
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        PrefixCountCache(tokenizer)
    )

    def prefix_counts(texts: pa.Array) -> list:
        return list(map(func, broadcast_cache.value.of_texts(texts.to_pylist())))

    return sliced_udf(docs.sparkSession, prefix_counts, return_type)(
        sanitize_text("text")
    )

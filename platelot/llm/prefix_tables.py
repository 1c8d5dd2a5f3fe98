"""The tokenizer's bytewise dynamic programming, vectorized over the distinct pieces of a batch."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from platelot.llm.token_endings import BOUNDARY, NO_TOKEN
from platelot.llm.tokenizer import START, Tokenizer
from platelot.llm.words import Ragged, dictionary_encode_tokens, concat_ranges

# Pieces longer than this many bytes are too rare to benefit from vectorization.
_MAX_VECTORIZED_LENGTH = 48


class PrefixTables:
    """The last token and token count for every byte prefix of every piece in pre-tokenized texts.

    ``pieces`` stores each text as a sequence of piece ids. Each distinct piece occupies a
    contiguous range of table positions, starting with its empty prefix.
    """

    def __init__(self, tokenizer: Tokenizer, split_texts: list[list[str]]):
        self.tokenizer = tokenizer
        self._token_sizes = tokenizer.token_endings.sizes
        self.pieces, unique_pieces = dictionary_encode_tokens(
            pa.array(split_texts, pa.list_(pa.string()))
        )
        unique_pieces = unique_pieces.cast(pa.binary())
        sizes = pc.binary_length(unique_pieces).to_numpy().astype(np.int64)
        self._ends = np.cumsum(sizes + 1) - 1
        starts = self._ends - sizes
        table_size = sizes.sum() + len(sizes)
        self._data = np.full(table_size, BOUNDARY, np.int16)
        piece_bytes = b"".join(unique_pieces.to_numpy(False))
        self._data[concat_ranges(starts + 1, sizes)] = np.frombuffer(
            piece_bytes, np.uint8
        )
        self._last = np.full(table_size, START, np.int32)
        self._counts = np.zeros(table_size, np.int32)

        is_short = sizes <= _MAX_VECTORIZED_LENGTH
        self._fill_in_step(starts[is_short], sizes[is_short])
        for piece_id in np.flatnonzero(~is_short):
            self._fill_alone(
                starts[piece_id], unique_pieces[piece_id].as_py().decode("latin-1")
            )
        self._as_one = tokenizer.whole_tokens(unique_pieces)
        self._totals = np.where(self._as_one == NO_TOKEN, self._counts[self._ends], 1)

    def piece_counts(self) -> Ragged:
        """Return the token count of each piece, grouped by text."""
        return Ragged(self._totals[self.pieces.values], self.pieces.sizes)

    def token_ids(self) -> pa.ListArray:
        """Return each text's token ids by backtracking from the end of each piece."""
        piece_tokens = Ragged(np.repeat(self._as_one, self._totals), self._totals)
        needs_backtrack = self._as_one == NO_TOKEN
        positions = self._ends[needs_backtrack]
        starts = piece_tokens.starts[needs_backtrack]
        while len(positions):
            piece_tokens.values[starts + self._counts[positions] - 1] = self._last[
                positions
            ]
            positions = positions - self._token_sizes[self._last[positions]]
            is_active = self._counts[positions] > 0
            positions = positions[is_active]
            starts = starts[is_active]
        counts = self.piece_counts().values
        ids = piece_tokens.values[
            concat_ranges(piece_tokens.starts[self.pieces.values], counts)
        ]
        offsets = np.cumsum([0, *self.pieces.total(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def _fill_in_step(self, positions: np.ndarray, bytes_left: np.ndarray) -> None:
        """Extend all pieces one byte per vectorized step, computing shared prefixes only once."""
        prefix_ids = np.zeros(len(positions), np.int64)
        while len(positions):
            positions = positions + 1
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids * BOUNDARY + self._data[positions]
            )
            prefix_positions = np.empty(len(unique_prefixes), np.int64)
            prefix_positions[prefix_ids] = positions
            self._last[positions] = tokens = self._valid_last_tokens(prefix_positions)[
                prefix_ids
            ]
            self._counts[positions] = (
                self._counts[positions - self._token_sizes[tokens]] + 1
            )
            is_active = bytes_left > 1
            positions = positions[is_active]
            prefix_ids = prefix_ids[is_active]
            bytes_left = bytes_left[is_active] - 1

    def _valid_last_tokens(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each position that can follow the preceding token."""
        endings = self.tokenizer.token_endings
        vocabulary_size = len(self._token_sizes)
        tokens = endings.longest_at(self._data, positions)
        pending = np.arange(len(positions))
        while len(pending):
            candidates = tokens[pending]
            if NO_TOKEN in candidates:
                raise ValueError("the vocabulary cannot spell every byte")
            prev_tokens = self._last[
                positions[pending] - self._token_sizes[candidates]
            ].astype(np.int64)
            pair_ids, pair_keys = pd.factorize(
                prev_tokens * vocabulary_size + candidates
            )
            token_pairs = zip(
                *(ids.tolist() for ids in divmod(pair_keys, vocabulary_size))
            )
            is_valid = np.fromiter(
                map(self.tokenizer.may_follow.__getitem__, token_pairs), bool
            )
            pending = pending[~is_valid[pair_ids]]
            tokens[pending] = endings.shorter[tokens[pending]]
        return tokens

    def _fill_alone(self, start: int, piece: str) -> None:
        last_tokens = self.tokenizer.extend([START], piece)
        positions = slice(start, start + len(last_tokens))
        self._last[positions], self._counts[positions] = (
            last_tokens,
            self.tokenizer.count_along(last_tokens),
        )

"""Byte-level BPE encoding, decoding and incremental re-encoding of edited text."""

from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, BinaryType

from platelot.llm.batches import sliced_udf, sanitize_text
from platelot.llm.prefix_tables import PrefixTables
from platelot.llm.tokenizer import (
    START,
    BoundedCache,
    Tokenizer,
    to_byte_string,
    create_piece_cache,
)
from platelot.schemas import INT, LONG

TOKEN_IDS = ArrayType(INT)

# Whitespace after a non-whitespace character always ends a pre-token, regardless of context.
_NEXT_WORD_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_WORD_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)
_END_OF_TEXT = 2**62


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column. Null or empty text has no tokens."""
    encoder = docs_df.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def bpe_encode(texts: pa.Array) -> pa.ListArray:
        return encoder.value.encode_batch(texts.to_pylist())

    encode_udf = sliced_udf(docs_df.sparkSession, bpe_encode, TOKEN_IDS)
    return docs_df.withColumn("token_ids", encode_udf(sanitize_text("text")))


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    token_strings = [
        tokenizer.spellings.get(token_id)
        for token_id in range(max(tokenizer.spellings) + 1)
    ]
    vocab = pa.array(
        [token and token.encode("latin-1") for token in token_strings], pa.binary()
    )

    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    decode_udf = sliced_udf(encoded_df.sparkSession, bpe_decode, BinaryType())
    return encoded_df.withColumn("decoded", decode_udf(_token_ids()))


def replace_range(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``token_ids`` to reflect replacing the characters in ``[start, end)``.

    Only the words affected by the edit are re-encoded, and the result matches a full encoding of
    the edited text. Positions are 0-based and clamped to the text. A null position means the end of
    the text, and a null replacement deletes the range.
    """
    if any(regex.search(r"\s", special_token) for special_token in tokenizer.special):
        raise ValueError(
            "texts cannot be edited in place if a special token holds white space"
        )
    encoder = encoded_df.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def bpe_splice(id_lists: pa.Array, *edit_columns: pa.Array) -> list[np.ndarray]:
        edit_args = (column.to_pylist() for column in edit_columns)
        return list(map(encoder.value.splice, id_lists.to_numpy(False), *edit_args))

    bounds = (coalesce(bound.cast(LONG), lit(_END_OF_TEXT)) for bound in (start, end))
    splice_udf = sliced_udf(encoded_df.sparkSession, bpe_splice, TOKEN_IDS)
    return encoded_df.withColumn(
        "token_ids", splice_udf(_token_ids(), *bounds, sanitize_text(replacement))
    )


def append_text(
    encoded_df: DataFrame, tokenizer: Tokenizer, suffix: Column
) -> DataFrame:
    """Update ``token_ids`` to reflect appending ``suffix``, re-encoding only from the last word."""
    return replace_range(encoded_df, tokenizer, lit(None), lit(None), suffix)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer wrapper with a per-worker cache of token ids for each piece (pre-token)."""

    tokenizer: Tokenizer

    def encode_batch(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of texts into lists of token ids."""
        return PrefixTables(
            self.tokenizer, list(map(self.tokenizer.split, texts))
        ).token_ids()

    def encode(self, text: str) -> np.ndarray:
        """Encode a single short text, such as the words around an edit."""
        packed_ids = map(self._packed_ids.__getitem__, self.tokenizer.split(text))
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def splice(
        self, ids: np.ndarray, start: int, end: int, replacement: str
    ) -> np.ndarray:
        """Return the ids after an edit, re-encoding only between the enclosing word boundaries."""
        tokens = [self.tokenizer.spellings[token_id] for token_id in ids.tolist()]
        text = "".join(tokens).encode("latin-1").decode()
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_match = _PREVIOUS_WORD_BOUNDARY.search(text, 0, start)
        next_match = _NEXT_WORD_BOUNDARY.search(text, end)
        left = prev_match.start() + 1 if prev_match else 0
        right = next_match.start() + 1 if next_match else len(text)
        byte_offsets = [len(text[:boundary].encode()) for boundary in (left, right)]
        token_start, token_end = np.cumsum([0, *map(len, tokens)]).searchsorted(
            byte_offsets
        )
        new_ids = self.encode(text[left:start] + replacement + text[end:right])
        return np.concatenate([ids[:token_start], new_ids, ids[token_end:]])

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        return create_piece_cache(
            lambda piece: array("i", self._piece_ids(piece)).tobytes()
        )

    def _piece_ids(self, piece: str) -> list[int]:
        tokenizer = self.tokenizer
        byte_string = to_byte_string(piece)
        if piece in tokenizer.special:
            return [tokenizer.special[piece]]
        if tokenizer.whole_pieces and byte_string in tokenizer.ids:
            return [tokenizer.ids[byte_string]]
        last_tokens = tokenizer.extend([START], byte_string)
        ids = []
        end = len(byte_string)
        while end:
            ids.append(last_tokens[end])
            end -= len(tokenizer.spellings[ids[-1]])
        return ids[::-1]


def _token_ids() -> Column:
    return coalesce(col("token_ids").cast(TOKEN_IDS), F.array().cast(TOKEN_IDS))

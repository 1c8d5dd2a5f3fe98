"""Word tokenization and shingling for batches of texts, backed by flat arrays."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored as flat ``values`` and row ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each row in ``values``."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.starts[text] : self.starts[text] + self.sizes[text]]

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per value) within each row."""
        return np.bincount(self.owners, weights, len(self.sizes))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask."""
        return Ragged(
            self.values[mask], np.bincount(self.owners[mask], minlength=len(self.sizes))
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, size in zip(self.starts.tolist(), self.sizes.tolist()):
            values[start : start + size].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.starts[self.sizes > 0]] = True
        return Ragged(values, self.sizes).where(is_first)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def dictionary_encode_tokens(tokens: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode each list's non-empty strings, returning the ids and the dictionary."""
    encoded = tokens.flatten().dictionary_encode()
    ids = Ragged(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy().astype(np.int64)
    )
    non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return (
        ids if non_empty.all() else ids.where(non_empty[ids.values])
    ), encoded.dictionary


def tokenize_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def shingle_hashes(texts: pa.Array, width: int) -> Ragged:
    """Compute a 64-bit hash of each ``width``-word shingle, stable across batches.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words, vocabulary = tokenize_words(texts)
    digests = map(
        xxhash.xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_numpy(False)
    )
    hashes = np.fromiter(digests, np.uint64, len(vocabulary))

    def combine(acc: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
        return (acc ^ (acc >> np.uint64(29))) * _ODD_MULTIPLIER + word_hash

    return _reduce_ngrams(Ragged(hashes[words.values], words.sizes), width, combine)


def shingle_numbers(texts: pa.Array, width: int) -> Ragged:
    """Like ``shingle_hashes``, but return collision-free ids, comparable only within this batch."""
    words, vocabulary = tokenize_words(texts)

    def combine(acc: np.ndarray, word_id: np.ndarray) -> np.ndarray:
        return pd.factorize(acc * (len(vocabulary) + 1) + word_id)[0]

    return _reduce_ngrams(
        Ragged(words.values.astype(np.int64) + 1, words.sizes), width, combine
    )


def _reduce_ngrams(words: Ragged, width: int, combine: Callable) -> Ragged:
    """Reduce each word n-gram to one value, zero-padding texts shorter than ``width``."""
    starts = words.starts + np.arange(len(words.sizes)) * width
    length = len(words.values) + len(words.sizes) * width
    padded = np.zeros(length + width, words.values.dtype)
    padded[concat_ranges(starts, words.sizes)] = words.values
    acc = padded[:length]
    for offset in range(1, width):
        acc = combine(acc, padded[offset : offset + length])
    ngram_counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    return Ragged(acc[concat_ranges(starts, ngram_counts)], ngram_counts)

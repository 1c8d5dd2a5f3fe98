"""Language-agnostic, document-level text statistics for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from platelot.llm.batches import sliced_udf, sanitize_text
from platelot.llm.words import Ragged, dictionary_encode_tokens, tokenize_words
from platelot.schemas import DOUBLE, build_schema

# Each statistic is the fraction of a text's non-whitespace characters in a character class.
_CHARACTER_RATIO_PATTERNS = {
    "letter_share": r"\pL\pM",
    "upper_case_share": r"\p{Lu}",
    "digit_share": r"\pN",
    "punctuation_share": r".,;:!?…。、，！？",
    "symbol_share": r"\pS#%&*@/\\_{}\[\]",
}
# Each statistic is the fraction of a text's words that match a pattern.
_WORD_RATIO_PATTERNS = {
    "short_word_share": r"^\pL{1,3}$",
    "letterless_word_share": r"^\PL+$",
    "sentence_end_share": r"[.!?。！？]$",
    "repeated_sign_share": r"[\pP\pS]{2}",
}
STATISTIC_NAMES = [
    "words",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "distinct_word_pair_share",
    "distinct_line_share",
    "stutter_share",
    *_CHARACTER_RATIO_PATTERNS,
    *_WORD_RATIO_PATTERNS,
]


def compute_text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of ``STATISTIC_NAMES``: always finite, all zero for null or empty text."""
    schema = build_schema(**dict.fromkeys(STATISTIC_NAMES, DOUBLE))
    return sliced_udf(spark, measure_texts, schema, limit=4 << 20)(sanitize_text(text))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute statistics for a batch. Patterns run once per distinct word, not per occurrence."""
    words, vocabulary = tokenize_words(texts)
    lines, _ = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    prev_word_ids = np.roll(words.values, 1).astype(np.int64)
    prev_word_ids[words.starts[words.sizes > 0]] = -1
    bigrams = Ragged(prev_word_ids * len(vocabulary) + words.values, words.sizes)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(False).astype(float)[words.values])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    char_counts = sum_per_text(pc.utf8_length(vocabulary))
    stats = {
        "words": words.sizes.astype(float),
        "mean_word_length": safe_divide(char_counts, words.sizes),
        "words_per_line": safe_divide(words.sizes, lines.sizes),
        "distinct_word_share": safe_divide(words.distinct().sizes, words.sizes),
        "distinct_word_pair_share": safe_divide(bigrams.distinct().sizes, words.sizes),
        "distinct_line_share": safe_divide(lines.distinct().sizes, lines.sizes),
        "stutter_share": safe_divide(
            words.total(prev_word_ids == words.values), words.sizes
        ),
    }
    for name, char_class in _CHARACTER_RATIO_PATTERNS.items():
        class_counts = pc.utf8_length(
            pc.replace_substring_regex(vocabulary, f"[^{char_class}]+", "")
        )
        stats[name] = safe_divide(sum_per_text(class_counts), char_counts)
    for name, pattern in _WORD_RATIO_PATTERNS.items():
        stats[name] = safe_divide(
            sum_per_text(pc.match_substring_regex(vocabulary, pattern)), words.sizes
        )
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )

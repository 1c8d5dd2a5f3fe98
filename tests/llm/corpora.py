"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !!",
    "naïve 😀 漢字 e\u0301\x00\x1c\u00a0end",
    "it's  they'll\n\n  we've   ",
    "a" * 20_000,
    "word " * 20_000,
]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_near_duplicate_pairs(rng: random.Random, num_pairs: int) -> list[str]:
    """Generate unrelated texts, each followed by a near-duplicate with one extra word."""
    originals = [random_text(rng, 100) for _ in range(num_pairs)]
    return [text for original in originals for text in (original, f"{original} more")]


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    """Return the word shingles of ``text`` using a naive reference implementation."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}

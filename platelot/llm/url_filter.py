"""URL filtering with a weighted term blocklist and host and path override rules."""

import re
import string
from collections.abc import Iterable, Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from platelot.llm.batches import sliced_udf, sanitize_text, with_struct_fields
from platelot.schemas import DOUBLE, TEXT, build_schema

ALLOW, BLOCK = "allow", "block"

# Terms used by adult, gambling, piracy and spam sites. Strict terms have no benign use in a URL.
STRICT_TERMS = (
    "porn porno pornstar xxx hentai camgirl camgirls sexcam sexcams milf "
    "casino casinos sportsbook viagra cialis warez keygen"
).split()
# Soft terms are often benign, so several must match to block a URL.
SOFT_TERMS = (
    "adult sex sexy nude nudes naked erotic escort escorts fetish webcam cams dating hookup "
    "bet bets betting poker slots roulette jackpot lottery gambling bonus win prize free cheap "
    "pills pharmacy payday loan loans replica crack cracked torrent spam backlinks"
).split()

_TERM_HITS_SCHEMA = build_schema(terms=ArrayType(TEXT), term_score=DOUBLE)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def build_term_weights(
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_hits: int = 2,
) -> dict[str, float]:
    """Build weights that block on one ``strict`` term or ``soft_hits`` distinct ``soft`` terms."""
    return dict.fromkeys(soft, 1 / soft_hits) | dict.fromkeys(strict, 1.0)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``terms``, ``term_score``, ``rule`` and ``verdict``.

    Terms are matched case-insensitively against the full percent-decoded URL. Only whole words
    count, so ``sex`` does not match ``essex``, and multi-word terms match across any separator.
    The score is the sum of the distinct terms' weights, and a score of 1 or more blocks the URL.

    The longest matching rule overrides the score, with block rules winning ties. ``rules`` are
    compiled into the query plan and intended for a manually maintained list. A URL that is null
    or lacks ``://`` has an empty host and path.
    """
    automaton = ahocorasick.Automaton()
    for term, weight in (build_term_weights() if weights is None else weights).items():
        automaton.add_word(
            _normalize_words(term).strip(),
            (term, weight, len(_normalize_words(term).strip())),
        )
    automaton.make_automaton()

    def find_terms(urls: pa.Array) -> list[tuple]:
        hits_per_url = (
            _find_whole_word_matches(automaton, _normalize_words(unquote(url)))
            for url in urls.to_pylist()
        )
        return [
            (sorted(hits), round(sum(hits.values(), 0.0), 9)) for hits in hits_per_url
        ]

    url = sanitize_text("url")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    find_terms_udf = sliced_udf(pages.sparkSession, find_terms, _TERM_HITS_SCHEMA)
    scored_df = with_struct_fields(pages, find_terms_udf(url), _TERM_HITS_SCHEMA)
    matched_rule = _longest_matching_rule(rules, col("host"), col("path"))
    term_verdict = when(col("term_score") >= 1, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], term_verdict),
        }
    )


def _normalize_words(text: str) -> str:
    """Lowercase the text and keep only runs of letters, each surrounded by single spaces."""
    return _NON_LETTER_PATTERN.sub(" ", f" {text.lower()} ")


def _find_whole_word_matches(
    automaton: ahocorasick.Automaton, normalized_text: str
) -> dict[str, float]:
    matches = automaton.iter(normalized_text) if len(automaton) else ()
    return {
        term: weight
        for end, (term, weight, length) in matches
        if normalized_text[end - length] == " " == normalized_text[end + 1]
    }


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = (host == rule.host.lower()) | host.endswith(f".{rule.host.lower()}")
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(in_domain & path.startswith(rule.path), struct(*fields))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = lit(None).cast(build_schema(rule=TEXT, verdict=TEXT))
    return coalesce(*map(match_rule, sorted_rules), no_match)

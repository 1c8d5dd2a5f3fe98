"""Strict and loose PII patterns, and feature extraction for candidate matches.

The patterns are written so that Java's regex engine runs in linear time without stack growth on any
input: quantifiers are possessive, and a run of characters is only matched from its start.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from platelot.llm.spans import eval_once, find_matches

# This order breaks ties between spans with the same start offset.
PII_KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "secret"]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return eval_once(_extract_digits(value), is_valid)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# (pattern, validator) per kind. A match that passes validation is always treated as PII.
STRICT_PATTERNS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


class CandidateGenerator(NamedTuple):
    """A loose pattern for candidates of one PII kind, and the cue words that often precede them."""

    pattern: str
    cues: str


_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
CANDIDATE_GENERATORS = {
    "email": CandidateGenerator(
        rf"(?i)(?<![\pL\d._%+-])[\pL\d._%+-]++{_AT}[\pL\d-]++(?:{_DOT}[\pL\d-]++)++(?!@)",
        "e-?mail|mail|contact|write|reach|courriel|correo",
    ),
    "ip": CandidateGenerator(
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
        r"|(?<!\d)\d{1,3}(?:\[\.\]\d{1,3}){3}",
        "ip|ipv6|host|server|client|address",
    ),
    "card": CandidateGenerator(
        r"(?<!\d)\d(?:[ .-]?\d){11,}+",
        "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    ),
    "phone": CandidateGenerator(
        r"(?<![\w+])[+(]?\d(?:[ ()./-]{0,2}\d){6,}+",
        "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    "iban": CandidateGenerator(
        r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?\b",
        "iban|account|konto|compte|cuenta",
    ),
    "ssn": CandidateGenerator(
        r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])", "ssn|social security"
    ),
    "secret": CandidateGenerator(
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{16,}+",
        "token|secret|password|passwd|key|apikey|bearer",
    ),
}
# Every relevant match of the strict or loose patterns above also contains a match of this one.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at|dot)[\])}]| (?i:dot) "

# Cue words indicating that the following number or code is not PII.
_NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|part|tracking|ticket|ref|reference|version|build|commit|sha|"
    "checksum|hash|total|price|population|date|time|id"
)


def find_strict_spans(text: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each validated ``STRICT_PATTERNS`` match."""

    def find_for_kind(kind: str) -> Column:
        pattern, validator = STRICT_PATTERNS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: validator(match["value"])
        )
        return transform(valid_matches, lambda match: _build_span(kind, match))

    return concat(*map(find_for_kind, STRICT_PATTERNS))


def find_candidate_spans(text: Column) -> Column:
    """Return every ``CANDIDATE_GENERATORS`` match, overlaps included, with its ``features`` array."""

    def find_for_kind(kind: str) -> Column:
        pattern, cues = CANDIDATE_GENERATORS[kind]
        return transform(
            find_matches(text, pattern),
            lambda match: struct(
                lit(kind).alias("kind"),
                match.alias("match"),
                _is_preceded_by_cue(match, cues).alias("cued"),
            ),
        )

    def featurize(candidate: Column) -> Column:
        kind = candidate["kind"]
        match = candidate["match"]
        features = [
            value.cast("double")
            for value in _extract_features(kind, match, candidate["cued"])
        ]
        return _build_span(kind, match, array(*features).alias("features"))

    return transform(concat(*map(find_for_kind, CANDIDATE_GENERATORS)), featurize)


def _build_span(kind: Column | str, match: Column, *extra_fields: Column) -> Column:
    offsets = (match[bound].alias(bound) for bound in ("start", "end"))
    return struct(lit(kind).alias("kind"), *offsets, *extra_fields)


def _is_preceded_by_cue(match: Column, cues: str) -> Column:
    """Return whether any of the three words preceding the match is a cue word."""
    return match["before"].rlike(rf"(?iu)(?<!\pL)(?:{cues})(?:\PL+\pL+){{0,2}}\PL*$")


def _extract_features(kind: Column, match: Column, has_cue: Column) -> list[Column]:
    value = match["value"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    format_features = [
        length(value),
        count_matches(r"\d"),
        count_matches(r"\p{Lu}"),
        count_matches(r"[^\pL\d]"),
        count_matches(r"\d\pL|\pL\d"),
        count_matches(":"),
        _is_card_number(value),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()),
    ]
    context_features = [
        has_cue,
        _is_preceded_by_cue(match, _NON_PII_CUES),
        match["before"].rlike(r"(?:[$€£#/\pL]|\d[,.])$"),
        match["after"].rlike(
            r"(?i)^(?:[\pL/]|[,:]\d| ?(?:[%€]|(?:usd|eur|km|bytes|people)\b))"
        ),
    ]
    return [*(kind == name for name in PII_KINDS), *format_features, *context_features]


# Formats that make a candidate more or less likely to be PII. The trees learn the effect of each.
_FORMAT_PATTERNS = {
    "dialled": r"^(?:\(\d{2,4}\) ?\d{3,4}[ -]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4})$",
    "grouped_3_2_4": r"^\d{3}-\d\d-\d{4}$",
    "grouped_by_four": r"^\w{4}(?:[ .-]\w{4}){3}",
    "dated": r"^(?:(?:19|20)\d\d\D|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)",
    "marked_address": r"(?i)@|[\[({](?:at|\.)[\])}]| dot |\w::\w",
    "ends_in_a_name": r"\PL\pL{2,}$",
    "key_prefix": r"^(?:AKIA|ASIA|gh[pos]_|[sp]k[_-]|xox[abp]-)",
}

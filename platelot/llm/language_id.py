"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled as the suffix automaton of a reference text. A document is parsed greedily
into the longest phrases found in the reference. Fewer phrases indicate a closer language match.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from platelot.llm.batches import sliced_udf, sanitize_text, with_struct_fields
from platelot.operators.rows import top_k_per_key
from platelot.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from platelot.sources.scratch import create_local_df
from platelot.sources.shipping import ship_package

UNDETERMINED = "und"
PREDICTION_SCHEMA = build_schema(lang_pred=TEXT, score=DOUBLE, bits_per_byte=DOUBLE)

# Total across all languages. This bounds the model size, as an automaton has under 3 edges per byte.
MAX_REFERENCE_BYTES = 4 << 20
MAX_LANGUAGES = 1024

_LETTER = r"\p{L}"
_PHRASE_LENGTH_BITS = 8
_LANE_BYTES, _RUN_UP_BYTES = 512, 96


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of an automaton that accepts every substring of a reference. State 0 is the root."""

    reference_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        edges, link, depth, last = [{}], [-1], [0], 0
        for byte in reference:
            suffix, last = last, len(edges)
            edges.append({})
            link.append(0)
            depth.append(depth[suffix] + 1)
            while suffix >= 0 and byte not in edges[suffix]:
                edges[suffix][byte] = last
                suffix = link[suffix]
            if suffix < 0:
                continue
            target = link[last] = edges[suffix][byte]
            if depth[target] > depth[suffix] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                depth.append(depth[suffix] + 1)
                link[target] = link[last] = clone
                while suffix >= 0 and edges[suffix][byte] == target:
                    edges[suffix][byte] = clone
                    suffix = link[suffix]
        triples = (
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        )
        return cls(
            len(reference), *np.fromiter(triples, np.dtype((np.int32, 3))).T.copy()
        )

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode one phrase, which normalizes for the length of the reference."""
        return math.log2(self.reference_bytes + 1) + _PHRASE_LENGTH_BITS

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a phrase in the greedy parse of ``data``.

        The data is split into lanes for vectorized traversal of the automaton. Each lane predicts
        its initial state from a short warm-up window, and the few mispredicted lanes are reparsed.
        """
        table, byte_to_symbol, width = self._transitions()
        n_lanes = -(-len(data) // _LANE_BYTES)
        padded = np.zeros(_RUN_UP_BYTES + n_lanes * _LANE_BYTES, byte_to_symbol.dtype)
        padded[_RUN_UP_BYTES:][: len(data)] = byte_to_symbol[data]
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _RUN_UP_BYTES + _LANE_BYTES
        )
        symbols = windows[::_LANE_BYTES].T.copy()
        states = np.empty(symbols.shape, np.int32)
        state = np.zeros(n_lanes, np.int32)
        for step, symbol in enumerate(symbols):
            state = states[step] = table.take(state + symbol)

        predicted = states[_RUN_UP_BYTES - 1]
        final = states[-1]
        table_view = memoryview(table)
        for lane in np.flatnonzero(predicted[1:] != final[:-1]) + 1:
            while lane < n_lanes and predicted[lane] != final[lane - 1]:
                path = [int(final[lane - 1]), *symbols[_RUN_UP_BYTES:, lane].tolist()]
                states[_RUN_UP_BYTES - 1 :, lane] = list(
                    accumulate(path, lambda acc, x: table_view[acc + x])
                )
                lane += 1
        return (states[_RUN_UP_BYTES:] < width * width).T.ravel()[: len(data)]

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a flat transition table from ``row * width + symbol`` to the next ``row * width``.

        A missing edge leads to one of the first ``width`` rows, each of which marks a new phrase
        starting with its symbol. Symbol 0 represents every byte absent from the reference.
        """
        is_root_edge = self.sources == 0
        width = int(is_root_edge.sum()) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[self.labels[is_root_edge]] = np.arange(1, width)
        n_rows = width + self.targets.max(initial=0) + 1
        table = np.tile(np.arange(width, dtype=np.int32) * width, (n_rows, 1))
        table[self.sources + width, byte_to_symbol[self.labels]] = (
            self.targets + width
        ) * width
        table[1:width] = table[self.targets[is_root_edge] + width]
        return table.ravel(), byte_to_symbol, width


def fit_language_models(
    labelled_docs: DataFrame,
    texts_per_language: int = 500,
    reference_bytes: int = 128 << 10,
) -> dict[str, SuffixAutomaton]:
    """Fit one automaton per non-null ``lang``, using the rows whose ``text`` contains a letter.

    Each language's reference has at most ``reference_bytes``, taken evenly from at most
    ``texts_per_language`` distinct texts. Texts are sampled by hash, so row order and duplicates
    do not affect the result. The automata are built on the executors.
    """
    spark = labelled_docs.sparkSession
    text = col("text")
    valid_docs = (
        labelled_docs.select(
            col("lang").cast(TEXT), sanitize_text("text").alias("text")
        )
        .where(col("lang").isNotNull() & text.rlike(_LETTER))
        .withColumn("draw", xxhash64(text))
    )
    counts = valid_docs.groupBy("lang").agg(approx_count_distinct("draw"))
    count_rows = counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    reference_bytes = min(
        reference_bytes, MAX_REFERENCE_BYTES // max(len(count_rows), 1)
    )

    language_counts = create_local_df(
        spark, count_rows, build_schema(lang=TEXT, texts=LONG)
    )
    length = ceil(reference_bytes / least("texts", lit(texts_per_language)))
    start = pmod("draw", greatest(F.length(text) - length + 1, lit(1))) + 1
    sampled = (
        valid_docs.join(broadcast(language_counts), "lang")
        .where(
            (col("draw") / 2.0**64 + 0.5) * col("texts") < 2 * texts_per_language + 20
        )
        .select("lang", "draw", substr(text, start, length).alias("excerpt"))
    )
    excerpts = top_k_per_key(sampled.distinct(), ["lang"], ["draw"], texts_per_language)

    def build_automaton(sample: pa.Table) -> pa.Table:
        passages = _normalize_letters(sample.sort_by("draw")["excerpt"]).to_pylist()
        automaton = SuffixAutomaton.of("\0".join(passages).encode()[:reference_bytes])
        fields = {"lang": sample["lang"][0].as_py(), **vars(automaton)}
        return pa.table({name: [value] for name, value in fields.items()})

    ship_package(spark)
    edge_fields = dict.fromkeys(["sources", "labels", "targets"], ArrayType(INT))
    schema = build_schema(lang=TEXT, reference_bytes=LONG, **edge_fields)
    automata = excerpts.groupBy("lang").applyInArrow(build_automaton, schema)
    rows = automata.toArrow().sort_by("lang").to_pandas().itertuples(index=False)
    return {lang: SuffixAutomaton(*fields) for lang, *fields in rows}


def identify_languages(
    docs: DataFrame, models: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, the language that encodes the full ``text`` in the fewest bits.

    ``bits_per_byte`` is that encoding cost. ``score`` is the language's normalized weight, where
    each phrase saved doubles the weight. Ties resolve to the first language in sort order. The
    result is ``und`` with score 0 if the text is null or has no letters, or if ``models`` is empty.
    """
    languages = sorted(models)
    automata = docs.sparkSession.sparkContext.broadcast(
        [models[lang] for lang in languages]
    )

    def predict_batch(texts: pa.Array) -> list[tuple]:
        fallback = (UNDETERMINED, 0.0, None)
        if not languages:
            return [fallback] * len(texts)
        bits, n_bytes = _compute_code_lengths(texts, automata.value)
        min_bits = bits.min(axis=0)
        phrase_bits = max(a.bits_per_phrase for a in automata.value)
        scores = 1 / np.exp2((min_bits - bits) / phrase_bits).sum(axis=0)
        predictions = zip(
            (languages[i] for i in bits.argmin(axis=0)), scores, min_bits / n_bytes
        )
        letter_mask = pc.match_substring_regex(texts, _LETTER).to_pylist()
        return [
            row if has_letter else fallback
            for row, has_letter in zip(predictions, letter_mask)
        ]

    predict_udf = sliced_udf(
        docs.sparkSession, predict_batch, PREDICTION_SCHEMA, limit=6 << 20
    )
    return with_struct_fields(
        docs, predict_udf(sanitize_text("text")), PREDICTION_SCHEMA
    )


def _compute_code_lengths(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> tuple[np.ndarray, ...]:
    """Return each text's code length in bits per language, and its normalized length in bytes."""
    # References contain no newlines, so a newline ends the previous phrase and forms its own.
    data = np.frombuffer(
        "\n".join(["", *_normalize_letters(texts).to_pylist()]).encode(), np.uint8
    )
    starts = np.flatnonzero(data == ord("\n"))
    phrase_counts = [
        np.add.reduceat(a.phrase_starts(data), starts, dtype=np.int32) - 1
        for a in automata
    ]
    bits = np.array(
        [count * a.bits_per_phrase for count, a in zip(phrase_counts, automata)]
    )
    return bits, np.maximum(np.diff(starts, append=len(data)) - 1, 1)


def _normalize_letters(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Lowercase the texts and collapse runs of anything but letters and marks to a single space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )

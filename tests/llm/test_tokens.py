"""Check that token counts and encodings match tiktoken and Hugging Face tokenizers."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from platelot.llm.byte_bpe import Encoder, append_text, decode, encode, replace_range
from platelot.llm.corpus import Corpus
from platelot.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from platelot.llm.token_counts import (
    PrefixCountCache,
    count_tokens,
    longest_prefix_within,
    truncate_to_budget,
    with_prefix_counts,
)
from platelot.llm.tokenizer import SPLIT_PATTERN, START, BoundedCache, Tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import collect_column, make_df, sample_folder

VOCABULARIES = [COUNTING_VOCABULARY, ENCODING_VOCABULARY]
FRAGMENTS = [
    *" \n\t\u00a0\x1c'aelrsv01.<é漢😀",
    *[
        "  ",
        "'ll",
        "'re",
        " the",
        "tion",
        "aaaa",
        "<|endoftext|>",
        "<|end",
        "Привет",
        "…",
    ],
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
thorough_settings = settings(max_examples=300, deadline=None, database=None)

load = cache(Tokenizer.load)


@cache
def library_encoder(name: str):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        hf_tokenizer = tokenizers.Tokenizer.from_file(str(path))
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": SPLIT_PATTERN.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.mark.parametrize("name", VOCABULARIES)
@thorough_settings
@given(text=tricky_texts)
def test_prefix_counts_and_budget_cutoffs_match_reference(name, text):
    [counts] = PrefixCountCache(load(name)).of_texts([text])
    expected = [len(library_encoder(name)(text[:end])) for end in range(len(text) + 1)]
    assert [counts.at(end) for end in range(len(text) + 1)] == expected
    for budget in range(max(expected) + 1):
        max_prefix_len = max(
            end for end, count in enumerate(expected) if count <= budget
        )
        assert counts.longest_within(budget) == max_prefix_len


@pytest.mark.parametrize("name", VOCABULARIES)
@thorough_settings
@given(
    text=tricky_texts,
    new=tricky_texts,
    start=st.integers(0, 20),
    size=st.integers(0, 9),
)
def test_splice_matches_encoding_of_edited_text(name, text, new, start, size):
    encoder = Encoder(load(name))
    reference_encode = library_encoder(name)
    assert encoder.encode(text).tolist() == reference_encode(text)
    spliced = encoder.splice(encoder.encode(text), start, start + size, new)
    assert spliced.tolist() == reference_encode(
        text[:start] + new + text[start + size :]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_of_concatenated_random_tokens_matches_reference(name):
    tokens = random.Random(0).sample(list(load(name).ids), 20_000)
    text = "".join(tokens).encode("latin-1").decode(errors="ignore")
    for variant in (text, text.replace(" ", "")[:20_000]):
        encoder = Encoder(load(name))
        expected = library_encoder(name)(variant)
        assert encoder.encode(variant).tolist() == expected
        assert encoder.encode_batch([variant]).to_pylist() == [expected]


@pytest.mark.parametrize("name", VOCABULARIES)
@thorough_settings
@given(texts=st.lists(tricky_texts | st.integers(40, 70).map("=".__mul__), max_size=5))
def test_batch_encoding_matches_per_text_encoding(name, texts):
    expected = list(map(library_encoder(name), texts))
    assert Encoder(load(name)).encode_batch(texts).to_pylist() == expected


def test_incremental_last_token_table_matches_full_build():
    tokenizer = load(ENCODING_VOCABULARY)
    data = "internationalization" * 5
    last_tokens = [START]
    for end in range(0, len(data) + 1, 4):
        tokenizer.extend(last_tokens, data[:end])
    assert last_tokens == tokenizer.extend([START], data)


def test_bounded_cache_limits_its_size():
    squares = BoundedCache(lambda n: n * n, capacity=10)
    assert [squares[n] for n in range(100)] == [n * n for n in range(100)]
    assert len(squares) <= 11


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load("word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(spark):
    sample = collect_column(Corpus(spark, sample_folder("sf0.001")).documents(), "text")
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        "before<|endoftext|> after",
        *sample,
    ]


def test_document_token_counts_match_reference(spark, texts):
    docs = documents(spark, texts).coalesce(2).withColumn("n_tokens", lit("replaced"))
    reference_encode = library_encoder(COUNTING_VOCABULARY)
    rows = count_tokens(docs, load(COUNTING_VOCABULARY), budget=100).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(reference_encode(row.text or ""))
        assert (
            row.fit_tokens
            == len(reference_encode((row.text or "")[: row.fit_chars]))
            <= 100
        )


def test_stored_prefix_counts_and_truncation_give_longest_prefix_within_budget(spark):
    text = "One 😀 two, three and four."
    reference_encode = library_encoder(COUNTING_VOCABULARY)
    max_prefix_len = max(
        end for end in range(len(text)) if len(reference_encode(text[:end])) <= 4
    )
    docs = documents(spark, [text, None]).coalesce(1)
    prefix_counts_df = with_prefix_counts(docs, load(COUNTING_VOCABULARY))
    cutoffs_df = prefix_counts_df.withColumn(
        "fit", longest_prefix_within("prefix_tokens", 4)
    )
    assert collect_by_doc_id(cutoffs_df, "fit") == [max_prefix_len, 0]
    truncated_df = truncate_to_budget(docs, load(COUNTING_VOCABULARY), 4)
    assert collect_by_doc_id(truncated_df, "text") == [text[:max_prefix_len], ""]


def test_encode_decode_round_trip(spark, texts):
    tokenizer = load(ENCODING_VOCABULARY)
    docs = documents(spark, texts).coalesce(2).withColumn("token_ids", lit("replaced"))
    rows = decode(encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library_encoder(ENCODING_VOCABULARY)(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_array_with_unknown_token_id_decodes_to_null(spark):
    rows = enumerate([[0, 1], None, [], [0, None], [-1], [10**6]])
    encoded_df = make_df(spark, "doc_id long, token_ids array<int>", rows).coalesce(1)
    decoded = collect_by_doc_id(
        decode(encoded_df, load(ENCODING_VOCABULARY)), "decoded"
    )
    assert decoded == [b'!"', b"", b"", None, None, None]


def test_replace_range_and_append_text_update_token_ids(spark):
    tokenizer = load(ENCODING_VOCABULARY)
    reference_encode = library_encoder(ENCODING_VOCABULARY)
    df = encode(documents(spark, ["Él came to the inter", None]).coalesce(1), tokenizer)
    df = replace_range(df, tokenizer, lit(3), lit(7), lit("went"))
    df = append_text(df, tokenizer, lit("view"))
    assert collect_by_doc_id(df, "token_ids") == [
        reference_encode("Él went to the interview"),
        reference_encode("wentview"),
    ]

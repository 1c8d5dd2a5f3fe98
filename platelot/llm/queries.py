"""Predefined queries. Each applies one operator to a full table in a ``Corpus`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from platelot.llm import byte_bpe
from platelot.llm.batches import sanitize_text
from platelot.llm.corpus import Corpus, is_held_out
from platelot.llm.decontamination import find_leaks
from platelot.llm.exact_dedup import group_exact_duplicates
from platelot.llm.html_extraction import extract_main_text
from platelot.llm.jaccard_join import cluster_near_duplicates
from platelot.llm.language_id import fit_language_models, identify_languages
from platelot.llm.pii import detect_pii, fit_span_model
from platelot.llm.pii_candidates import STRICT_PATTERNS
from platelot.llm.pii_examples import generate_seed_examples
from platelot.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from platelot.llm.token_counts import TOKEN_BUDGET, count_tokens
from platelot.llm.tokenizer import Tokenizer
from platelot.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Manually curated allow and block rules, by host and path.
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents that are not held out."""
    docs = Corpus(spark, data_dir).documents()
    predictions = identify_languages(
        docs, fit_language_models(docs.where(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how much fits in a 1,024-token context window."""
    tokenizer = Tokenizer.load(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(Corpus(spark, data_dir).documents(), tokenizer).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_BUDGET).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the latest (largest id) in each group."""
    return group_exact_duplicates(Corpus(spark, data_dir).documents(), keep="largest")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the strict matches."""
    model = fit_span_model(generate_seed_examples(spark))
    strict_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(Corpus(spark, data_dir).documents(), model).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_PATTERNS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return cluster_near_duplicates(Corpus(spark, data_dir).documents())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("max_containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded bytes."""
    tokenizer = Tokenizer.load(ENCODING_VOCABULARY, tokenizer_dir)
    encoded = byte_bpe.encode(Corpus(spark, data_dir).documents(), tokenizer)
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return byte_bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_quality_classifier(corpus: Corpus) -> RuleEnsemble:
    """Train the quality classifier on the corpus labels that are not held out."""
    return fit_quality_rules(corpus.documents(), corpus.labels().where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with its probability of being labelled good quality."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents(), train_quality_classifier(corpus))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the deciding rule or terms."""
    classified = classify_urls(Corpus(spark, data_dir).pages(), URL_RULES)
    terms = array_join("terms", ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "term_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(Corpus(spark, data_dir).pages())
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )

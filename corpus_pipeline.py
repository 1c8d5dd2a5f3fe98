"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last return a subset of the input rows, preserving any extra columns. Null text is treated as empty,
and empty input yields empty output. Each operator documents how it handles ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from platelot.llm.byte_bpe import encode
from platelot.llm.corpus import Corpus
from platelot.llm.decontamination import drop_contaminated
from platelot.llm.exact_dedup import drop_exact_duplicates
from platelot.llm.jaccard_join import drop_near_duplicates
from platelot.llm.quality import drop_low_quality
from platelot.llm.queries import ENCODING_VOCABULARY, train_quality_classifier
from platelot.llm.tokenizer import Tokenizer
from platelot.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents."""
    return drop_low_quality(docs, train_quality_classifier(Corpus(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``token_ids``."""
    encoded = encode(docs, Tokenizer.load(ENCODING_VOCABULARY))
    return encoded.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs

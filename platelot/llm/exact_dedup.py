"""Sort-based exact deduplication: sorting the texts makes duplicates adjacent.

Spark samples range boundaries, range-partitions the rows and sorts each partition, spilling to disk
if needed. Adjacent texts are then compared in full, so equality never depends on a hash alone.

The partition key holds a text's prefix and checksum, which keeps the sample small regardless of
text length. The key ends with ``doc_id``, so a large duplicate group is spread over many partitions
instead of skewing one. The few runs that are split across boundaries are merged afterwards.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    xxhash64,
)
from pyspark.sql.types import BinaryType, BooleanType

from platelot.operators.skew import skew_aware_join
from platelot.schemas import LONG, build_schema
from platelot.sources.scratch import materialize
from platelot.sources.shipping import ship_package

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_RANGE_KEY_BYTES = 32
_RUN_SCHEMA = build_schema(
    keep_id=LONG,
    keep_place=LONG,
    group_size=LONG,
    is_cut=BooleanType(),
    cut_text=BinaryType(),
)


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts count as duplicates."""
    return text


def fold_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def group_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte by byte after ``normalise``, with null treated as empty. Exactly one row
    per group is marked ``kept``, even if entire rows are duplicated: the one with the smallest or
    largest ``doc_id`` according to ``keep``, with null ids ranked last. Other columns are ignored.
    """
    runs = _find_duplicate_runs(
        docs.select("doc_id", "text"), struct("row.doc_id"), keep, normalise
    )
    return _merge_boundary_runs(materialize(runs)).select(
        "row.doc_id",
        "keep_id",
        "group_size",
        _is_canonical_row().alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = unchanged
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, preserving all input columns."""
    first_per_run_df = _find_duplicate_runs(docs, col("row"), keep, normalise).where(
        _is_canonical_row()
    )
    return (
        _merge_boundary_runs(materialize(first_per_run_df))
        .where(_is_canonical_row())
        .select("row.*")
    )


def _is_canonical_row() -> Column:
    return col("place") == col("keep_place")


def _find_duplicate_runs(
    docs: DataFrame, payload: Column, keep: KeepPolicy, normalise: Normaliser
) -> DataFrame:
    """Return each row's ``payload`` as ``row``, its sort position ``place`` and its run metadata."""
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]("id")
    content = normalise(coalesce("row.text", lit(""))).cast("binary")
    sorted_df = (
        docs.select(struct("*").alias("row"))
        .withColumns(
            {
                "head": substring(content, 1, _RANGE_KEY_BYTES),
                "checksum": xxhash64(content),
                "id": col("row.doc_id").cast(LONG),
            }
        )
        .repartitionByRange("head", "checksum", id_order)
        .sortWithinPartitions("head", "checksum", content, id_order)
        .select(
            payload.alias("row"),
            monotonically_increasing_id().alias("place"),
            sha2(content, 256).alias("text_sha256"),
            "id",
            "checksum",
            content.alias("content"),
        )
    )
    ship_package(docs.sparkSession)
    return sorted_df.mapInArrow(
        _find_runs_in_batches, build_schema(sorted_df.schema[:3], _RUN_SCHEMA)
    )


def _find_runs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find duplicate runs in each sorted batch. Boundary runs may continue in other batches."""
    for batch in filter(len, batches):
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(False)
        )
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(batch))
        first_indices = np.repeat(starts, sizes)
        is_boundary = np.isin(checksum, checksum[[0, -1]])
        boundary_text = content.take(
            pa.array(first_indices, mask=~(is_boundary & is_run_start))
        )
        run_columns = [
            batch["id"].take(first_indices),
            batch["place"].take(first_indices),
            np.repeat(sizes, sizes),
        ]
        yield pa.record_batch(
            [*batch.columns[:3], *run_columns, is_boundary, boundary_text],
            [*batch.column_names[:3], *_RUN_SCHEMA.names],
        )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge boundary runs that have the same text. Each one stores its text in its first row."""
    merged_df = materialize(
        runs.where(col("cut_text").isNotNull())
        .groupBy("text_sha256", "cut_text")
        .agg(
            min_by("keep_id", "place").alias("keep_id"),
            F.min("place").alias("keep_place"),
            F.sum("group_size").alias("group_size"),
        )
        .drop("cut_text")
    )
    boundary_df = runs.where("is_cut").select("row", "place", "text_sha256")
    resolved_df = skew_aware_join(
        boundary_df, merged_df, ["text_sha256"], deal_by=["place"]
    )
    return runs.where(~col("is_cut")).select(*resolved_df.columns).union(resolved_df)

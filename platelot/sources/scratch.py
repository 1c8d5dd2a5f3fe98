"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platelot.sources.folders import resolve_hadoop_path

_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/platelot-{label}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and Spark plans their joins using the table's actual size.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.parquet(f"{folder}/rows")
    materialized = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_folder_by_df[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results, which must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _scratch_folder_by_df.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as counts or model coefficients.

    Converting through Arrow produces a local relation, so reading it starts no Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platelot-"))
    return sc.getCheckpointDir()

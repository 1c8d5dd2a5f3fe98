"""CSV I/O that is compatible with other tools and supports lossless round trips.

By default, Spark trims whitespace, escapes quotes with a backslash and ends a record at a newline
inside quotes. This module overrides all three defaults.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number, struct
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Multiline CSV files are not splittable, so cap their size to keep reads parallel.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. Sort order is preserved."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file or folder, failing on a header mismatch or a malformed value.

    Empty fields are read as null. As in most tools, this includes quoted empty strings, unless
    ``keep_empty_text`` is set.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if keep_empty_text:
        # Spark distinguishes quoted from unquoted empty fields only if nullValue is non-empty.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a small ordered report, adding each row's 1-based position as ``row_no``."""
    df = read_csv(spark, path, schema, keep_empty_text=True)
    position = struct("_metadata.file_name", monotonically_increasing_id())
    row_no = row_number().over(Window.orderBy("position"))
    return df.withColumn("position", position).select(
        row_no.alias("row_no"), *schema.names
    )

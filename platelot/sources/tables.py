"""Versioned Parquet tables with atomic writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platelot.operators.rows import first_per_key, null_safe_join_condition, union_all
from platelot.sources.folders import VersionedFolder

_TOMBSTONE = "_removed"
_AGE = "_age"


class _BaseTable:
    """Base class for versioned tables. The schema defaults to that of the stored files.

    ``partition_by`` requires a schema and enables partition pruning on those columns.
    With ``rebalance``, rows are shuffled into few files per partition; otherwise every task
    writes its own files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self.rebalance = rebalance
        self.path = path
        self.schema = schema
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.live())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. ``df`` may be derived from this table."""
        return self._write(df, delta=False)

    def _write(self, df: DataFrame, *extra_cols: Column, delta: bool) -> DataFrame:
        self.schema = self.schema or df.schema
        with self.versions.next_version(delta) as folder:
            df = df.select(*self.schema.names, *extra_cols)
            if self.partition_by and self.rebalance:
                df = df.hint("rebalance", *self.partition_by)
            df.write.parquet(folder, partitionBy=self.partition_by or None)
        return self._scan([folder])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        if self.partition_by:
            return union_all(map(reader.parquet, folders)).select(*self.schema.names)
        return reader.parquet(*folders)


class Table(_BaseTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.versions.required())

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows as stored."""
        return self._write(df, delta=True)


class KeyedTable(_BaseTable):
    """A merge-on-read table with one row per key, for streams that update a small share of rows.

    Each upsert writes only the changed rows as a delta. Once ``max_deltas`` deltas accumulate,
    they are compacted into a new full version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_deltas: int = 20,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_deltas = max_deltas

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        base_folder, *delta_folders = self.versions.required()
        base_df = self._scan([base_folder])
        if not delta_folders:
            return base_df
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_TOMBSTONE, "boolean")
        )
        changes = union_all(
            reader.parquet(folder).withColumn(_AGE, lit(age))
            for age, folder in enumerate(reversed(delta_folders))
        )
        unchanged = base_df.join(
            changes, null_safe_join_condition(base_df, changes, self.keys), "left_anti"
        )
        upserted = first_per_key(changes, self.keys, [_AGE]).where(~col(_TOMBSTONE))
        return unchanged.unionByName(upserted.select(*self.schema.names))

    def upsert(self, changes: DataFrame, remove_if: Column | None = None) -> None:
        """Apply one change per key: upsert the row, or delete the key if ``remove_if`` is true.

        Reapplying the most recent changes is idempotent.
        """
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        if not self.exists():
            self.replace(changes.where(~is_deleted))
            return
        self._write(changes, is_deleted.alias(_TOMBSTONE), delta=True)
        if len(self.versions.required()) > self.max_deltas:
            self.replace(self.read())

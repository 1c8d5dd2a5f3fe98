"""Helpers for naming and timing pipeline stages and writing their output."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from platelot.sources.tables import Table

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails, aborting downstream stages. Chained from the original error."""


class StoredTable(NamedTuple):
    """A newly written table and its row count."""

    rows: DataFrame
    num_rows: int


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log a block's duration, or wrap its error in a ``StageFailed`` naming the stage."""
    start_time = time.monotonic()
    try:
        yield
    except StageFailed:
        raise
    except Exception as error:
        raise StageFailed(f"stage '{name}' failed: {error}") from error
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


def store_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Write ``df`` as the table ``name`` in ``folder``, overwriting it if it exists.

    The data is not shuffled, so the ``partition_by`` columns should have low cardinality.
    """
    with stage(f"store {name}"):
        path = f"{folder}/{name}"
        table = Table(df.sparkSession, path, df.schema, partition_by, rebalance=False)
        stored_df = table.replace(df)
        num_rows = stored_df.count()
    log.info("%s has %d rows", name, num_rows)
    return StoredTable(stored_df, num_rows)

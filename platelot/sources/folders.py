"""Folder utilities and atomic versioned writes for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v(\d{8})(-delta)?")
_COMMIT_MARKER = "_COMPLETE"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


class VersionedFolder:
    """A folder that stores each write as a new, numbered version subfolder.

    Spark's overwrite mode deletes before it writes, so an interrupted write loses data and a job
    cannot overwrite its own input. Here a version is committed by creating its marker file, which
    requires no atomic rename. A full version supersedes all earlier ones; a delta adds to them.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[str] = []

    def live(self) -> list[str]:
        """Return the latest committed full version and later committed deltas, oldest first."""
        live_versions = []
        for match in reversed(self._versions()):
            folder = f"{self.path}/{match[0]}"
            if exists(self.spark, f"{folder}/{_COMMIT_MARKER}"):
                live_versions.append(folder)
                if not match[2]:
                    break
        return live_versions[::-1]

    def required(self) -> list[str]:
        """Return the live versions, raising ``FileNotFoundError`` if there are none."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return live_versions

    def superseded(self) -> list[str]:
        """Return the versions older than the live ones, for a retention job to remove."""
        live_versions = self.live()
        folders = (f"{self.path}/{match[0]}" for match in self._versions())
        return [
            folder for folder in folders if live_versions and folder < live_versions[0]
        ]

    @contextmanager
    def next_version(self, delta: bool = False) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        version = max((int(match[1]) for match in self._versions()), default=0) + 1
        folder = f"{self.path}/v{version:08d}{'-delta' if delta else ''}"
        self._remove_own_superseded()
        yield folder
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{folder}/{_COMMIT_MARKER}"
        )
        file_system.create(marker_path, False).close()
        self._written.append(folder)

    def _versions(self) -> list[re.Match]:
        matches = map(
            _VERSION_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        return [match for match in matches if match]

    def _remove_own_superseded(self) -> None:
        """Delete superseded versions so that a long-running stream does not accumulate them.

        Only versions written by this instance are deleted. Deletion is deferred by one write to
        give in-flight readers time to finish.
        """
        if len(self._written) < 2:
            return
        for folder in set(self._written).intersection(self.superseded()):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
            self._written.remove(folder)

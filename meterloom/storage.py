"""Utilities for shared staging storage and small metadata files on any Hadoop file system."""

from __future__ import annotations

import tempfile
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Parquet is split by row groups of about this size, so a smaller file is read by one task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="meterloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the shared root."""
    return f"{shared_root(spark)}/meterloom/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared root so it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default under the shared root, and read it back.

    Unlike a checkpoint, this gives downstream queries column pruning and accurate size statistics.
    """
    path = path or work_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def unsorted_writes(spark: SparkSession, max_open_files: int = 16) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes can skip sorting.

    A task that writes to more than ``max_open_files`` partitions still sorts its remaining rows.
    """
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_value) or max_open_files)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and its ``FileSystem``, using the session's Hadoop config."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def _file_bytes(spark: SparkSession, uri: str) -> int:
    hadoop_path, fs = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def _estimate_row_groups(spark: SparkSession, uri: str) -> int:
    return 1 + _file_bytes(spark, uri) // _ROW_GROUP_BYTES


def reads_one_file(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` reads a single file of at most ``max_bytes``."""
    files = df._jdf.inputFiles()
    return len(files) == 1 and _file_bytes(df.sparkSession, files[0]) <= max_bytes


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, such as parsing.

    This shuffles only if the input files are too few and small to use more than half the cores.
    """
    # Keep the file list in the JVM, since fetching it takes one Py4J call per file.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and 2 * sum(_estimate_row_groups(spark, uri) for uri in files) <= cores
    ):
        return df.repartition(cores)
    return df


class Folder:
    """Listing and small metadata file I/O for a folder. Never deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._as_path = self._hadoop.Path
        self._root, self._files = _resolve_hadoop_path(spark, path)

    def make(self) -> str:
        """Create the folder if needed and return its fully qualified path."""
        self._files.mkdirs(self._root)
        return self._files.makeQualified(self._root).toString()

    def _visible(self) -> Iterator[str]:
        if self._files.exists(self._root):
            entries = self._files.listStatusIterator(self._root)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        return sorted(self._visible())

    def has_data(self) -> bool:
        return any(self._visible())

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def holds_only(self, pattern: str) -> bool:
        """Return whether all non-hidden entries match a glob. The listing stays in the JVM."""

        def count_matches(glob: str) -> int:
            return len(
                self._files.listStatus(self._root, self._hadoop.GlobFilter(glob))
            )

        return not self.exists() or count_matches("[!_.]*") == count_matches(pattern)

    def size(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def last_number(self, name_fn: Callable[[int], str]) -> int:
        """Return the highest entry number, or 0 if there are no entries.

        Uses exponential search to avoid a listing. Entries must be numbered consecutively from 1.
        """

        def is_missing(number: int) -> bool:
            return not self.holds(name_fn(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._as_path(self._root, name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._as_path(self._root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically. The file must not already exist."""
        temp_path = self._as_path(self._root, f"_{uuid4().hex}")
        target = self._as_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer.")

    def beside(self, template: str) -> str:
        """Return a sibling path, replacing ``{}`` in ``template`` with this folder's name."""
        qualified = self._files.makeQualified(self._root)
        return self._as_path(
            qualified.getParent(), template.format(qualified.getName())
        ).toString()

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._files.makeQualified(self._as_path(path))
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise OSError(f"Could not move {self.path} to {path}.")

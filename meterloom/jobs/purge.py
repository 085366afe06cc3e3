"""Purge rows belonging to closed spaces from a Parquet table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.storage import Folder, materialize

# Broadcast up to this many closed spaces to avoid shuffling the table.
_MAX_BROADCAST_SPACES = 1_000_000


def _plan_file(number: int) -> str:
    return f"{number}.planned"


@dataclass(frozen=True)
class TablePurger:
    """Purges closed spaces from the table at ``path``. Concurrent writes are not allowed.

    Retained rows are staged in the sibling directory ``_<folder>.purges`` and then swapped with
    the table. An interrupted purge loses no data and is completed by the next run.
    """

    spark: SparkSession
    table_name: str
    path: str
    ledger_path: str
    partition_by: Sequence[str] = ()

    def run(self, workspaces: DataFrame) -> None:
        """Remove spaces missing from ``workspaces`` and record their row counts in the ledger."""
        work_dir = self._work()
        last_purge = work_dir.last_number(_plan_file)
        if (
            last_purge
            and Folder(self.spark, self._part(last_purge, "retired")).exists()
        ):
            self._finish(last_purge)

        df = self.spark.read.parquet(self.path, mergeSchema=True)
        row_counts = df.groupBy("space_id").agg(F.count("*").alias("rows_removed"))
        closed = materialize(
            row_counts.join(workspaces.select("space_id"), "space_id", "anti")
        )
        if not (closed_count := closed.count()):
            return
        purge_keys = (
            F.broadcast(closed) if closed_count <= _MAX_BROADCAST_SPACES else closed
        )
        retained = df.join(purge_keys, "space_id", "anti").select(
            *map(as_column, df.columns)
        )

        number = last_purge + 1
        work_dir.create(_plan_file(number), uuid4().hex)
        retained.write.partitionBy(*self.partition_by).parquet(
            self._part(number, "kept")
        )
        ledger_entries = closed.select(F.lit(self.table_name).alias("table_name"), "*")
        ledger_entries.write.parquet(self._part(number, "removed"))
        Folder(self.spark, self.path).move_to(self._part(number, "retired"))
        self._finish(number)

    def retired_folders(self) -> list[str]:
        """Return paths of pre-purge table copies. Callers must delete them to complete erasure."""
        numbers = range(1, self._work().last_number(_plan_file) + 1)
        folders = (
            Folder(self.spark, self._part(number, "retired")) for number in numbers
        )
        return [folder.path for folder in folders if folder.exists()]

    def _finish(self, number: int) -> None:
        ledger_dir = Folder(self.spark, self.ledger_path).make()
        ledger_partition = (
            f"{ledger_dir}/purge_id=p{self._work().read(_plan_file(number))}"
        )
        for part, target in (("kept", self.path), ("removed", ledger_partition)):
            if (staged := Folder(self.spark, self._part(number, part))).exists():
                staged.move_to(target)

    def _work(self) -> Folder:
        return Folder(self.spark, Folder(self.spark, self.path).beside("_{}.purges"))

    def _part(self, number: int, name: str) -> str:
        return f"{self._work().path}/{number}.{name}"

"""A Parquet table with atomic overwrites of billing period partitions.

Rows are written to a new folder, then committed by a small version file listing every period's
current folders. Readers see either the old or the new version, even if a job fails mid-write.
Unaffected periods are neither read nor rewritten. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterloom.functions.periods import period_key
from meterloom.schemas import PERIOD_FOLDER
from meterloom.storage import Folder, cached

# The data folders of each period, oldest first.
_Folders = dict[str, list[str]]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: _Folders = field(default_factory=dict)
    # Applied load ids as [first, last] ranges, so consecutive micro-batches use constant space.
    loads: list[list[int]] = field(default_factory=list)
    latest_folders: list[str] = field(default_factory=list)

    def has_applied(self, load: int | None) -> bool:
        return load is not None and any(
            first <= load <= last for first, last in self.loads
        )

    def loads_with(self, load: int | None) -> list[list[int]]:
        ranges: list[list[int]] = []
        for first, last in (
            self.loads if load is None else sorted([*self.loads, [load, load]])
        ):
            if ranges and ranges[-1][1] + 1 == first:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        return ranges


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def collect_period_keys(df: DataFrame) -> list[int]:
    """Collect the distinct period keys. The result scales with the date range, not row count."""
    return sorted(row[0] for row in df.select(period_key()).distinct().collect())


class PeriodFolders:
    """Rows with a ``service_period_start_ms``, below ``path``. Periods go by keys like 202401."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")

    def _current(self) -> _Version:
        latest = self._versions.last_number(_version_file)
        if latest == 0:
            return _Version()
        return _Version(**json.loads(self._versions.read(_version_file(latest))))

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _rows(
        self,
        version: _Version,
        periods: Collection[int] | None,
        fallback: StructType | None = None,
    ) -> DataFrame:
        schema = (
            fallback if version.schema is None else StructType.fromJson(version.schema)
        )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        selected = [
            key for key in version.folders if periods is None or int(key) in periods
        ]
        return self._scan(
            [folder for key in selected for folder in version.folders[key]], schema
        )

    def _write(self, df: DataFrame, *sort_cols: str) -> _Folders:
        batch_dir = f"data/{uuid4().hex}"
        output_df = df.select("*", period_key().alias(PERIOD_FOLDER))
        output_df = output_df.sortWithinPartitions(PERIOD_FOLDER, *sort_cols)
        output_df.write.partitionBy(PERIOD_FOLDER).parquet(f"{self.path}/{batch_dir}")
        partition_dirs = Folder(self.spark, f"{self.path}/{batch_dir}").names()
        return {
            name.partition("=")[2]: [f"{batch_dir}/{name}"] for name in partition_dirs
        }

    def _commit(
        self,
        old: _Version,
        schema: StructType,
        base: _Folders,
        added: _Folders,
        load: int | None,
    ) -> None:
        folders = {key: base.get(key, []) + added.get(key, []) for key in base | added}
        latest = sum(added.values(), [])
        new = _Version(
            old.number + 1, schema.jsonValue(), folders, old.loads_with(load), latest
        )
        self._versions.create(_version_file(new.number), json.dumps(asdict(new)))

    def periods(self) -> list[int]:
        return sorted(map(int, self._current().folders))

    def has_applied(self, load: int) -> bool:
        return self._current().has_applied(load)

    def superseded_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for a retention job to remove."""
        referenced = set().union(*self._current().folders.values())
        return [
            f"{self.path}/data/{batch_dir}/{name}"
            for batch_dir in Folder(self.spark, f"{self.path}/data").names()
            for name in Folder(self.spark, f"{self.path}/data/{batch_dir}").names()
            if f"data/{batch_dir}/{name}" not in referenced
        ]


class PeriodTable(PeriodFolders):
    """A table for batch jobs that overwrite entire period partitions."""

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given periods (all by default), isolated from later writes."""
        return self._rows(self._current(), periods)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        load: int | None = None,
    ) -> None:
        """Overwrite the given periods, or by default the whole table, with ``df``.

        The ``load`` id is committed atomically with the data. Already applied loads are skipped.
        """
        version = self._current()
        if version.has_applied(load):
            return
        retained, added = {}, self._write(df)
        if periods is not None:
            if unexpected_periods := set(map(int, added)) - set(periods):
                raise ValueError(
                    f"The rows also cover the periods {sorted(unexpected_periods)}."
                )
            retained = {
                k: paths
                for k, paths in version.folders.items()
                if int(k) not in periods
            }
        self._commit(version, df.schema, retained, added, load)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load: int | None = None,
    ) -> list[int]:
        """Rewrite the periods affected by ``changes`` and return their keys.

        ``merge_fn`` receives the union of the changes and the existing rows in those periods.
        """
        with cached(changes):
            periods = collect_period_keys(changes)
            version = self._current()
            if not version.has_applied(load):
                existing_df = self._rows(version, periods, changes.schema)
                combined_df = existing_df.unionByName(changes, allowMissingColumns=True)
                self.replace(merge_fn(combined_df), periods, load)
        return periods

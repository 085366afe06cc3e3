"""A keyed change log for streaming writes. Each batch appends only the rows it changed."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.functions.columns import as_column
from meterloom.operators.ranking import top_k
from meterloom.sinks.period_table import PeriodFolders
from meterloom.storage import Folder

# A period with more folders than this has its newer ones compacted before the next write.
MAX_FOLDERS = 16

_SLOTS = 1024
_BOOKKEEPING = ("_batch", "_removed", "_slot")


def _slot(keys: Sequence[str]) -> Column:
    """Return the first key's hash bucket. Files are sorted by it so small lookups skip pages."""
    return F.pmod(F.xxhash64(keys[0]), F.lit(_SLOTS))


def _get_latest_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per key. Within a batch, inserts take precedence over deletes."""
    keys = [field.name for field in log_df.schema if field.metadata.get("key")]
    return top_k(log_df, keys, [F.desc("_batch"), "_removed"], 1)


def _get_active_rows(log_df: DataFrame) -> DataFrame:
    return _get_latest_entries(log_df).filter(~F.col("_removed"))


class ChangeLog(PeriodFolders):
    """Rows with a ``service_period_start_ms``, of which a read gives the newest for each key.

    A batch shows whole or not at all, and one that is offered again is skipped.
    """

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given periods (all by default), isolated from later writes."""
        return _get_active_rows(self._rows(self._current(), periods)).drop(
            *_BOOKKEEPING
        )

    def read_touched(
        self, changes: DataFrame, keys: Sequence[str], periods: Collection[int]
    ) -> DataFrame:
        """Read the current rows in ``periods`` that match ``changes`` on the leading ``keys``."""
        version = self._current()
        if version.schema is None:
            return changes.limit(0)
        slots = changes.agg(F.collect_set(_slot(keys))).first()[0]
        slots_sql = ", ".join(map(str, slots)) or "NULL"
        log_df = self._rows(version, periods).filter(f"_slot IN ({slots_sql})")
        matched_df = log_df.join(changes.select(*keys).distinct(), list(keys), "semi")
        return _get_active_rows(matched_df.select(*log_df.columns)).drop(*_BOOKKEEPING)

    def last_changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by the latest batch."""
        version = self._current()
        log_df = self._scan(version.latest_folders, StructType.fromJson(version.schema))
        change_dfs = log_df.filter("_removed"), log_df.filter("NOT _removed")
        return tuple(df.drop(*_BOOKKEEPING) for df in change_dfs)

    def upsert(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Insert ``rows``, replacing existing rows with the same key."""
        if self.has_applied(batch_id):
            # Streaming state is only committed when the batch is consumed, even on a retry.
            rows.write.format("noop").mode("append").save()
        self._append(rows.withColumn("_removed", F.lit(False)), keys, batch_id)

    def revise(
        self, old: DataFrame, new: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Replace the existing rows ``old`` with ``new``. Unchanged rows are not written."""
        added = new.withColumn("_sign", F.lit(1))
        removed = old.withColumn("_sign", F.lit(-1))
        signed = added.unionByName(removed, allowMissingColumns=True)
        diff = (
            signed.groupBy(*new.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign <> 0")
        )
        self._append(
            diff.withColumn("_removed", F.col("_sign") < 0).drop("_sign"),
            keys,
            batch_id,
        )

    def _append(self, entries: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        version = self._current()
        if version.has_applied(batch_id):
            return
        batch_col = F.lit(batch_id).cast("bigint")
        entries = entries.withColumns({"_batch": batch_col, "_slot": _slot(keys)})
        tagged_cols = (
            as_column(c).alias(c, metadata={"key": c in keys}) for c in entries.columns
        )
        entries = entries.select(*tagged_cols)
        retained = {
            key: self._compacted(paths, entries)
            for key, paths in version.folders.items()
        }
        self._commit(
            version, entries.schema, retained, self._write(entries, "_slot"), batch_id
        )

    def _compacted(self, folders: list[str], template_df: DataFrame) -> list[str]:
        """Compact a period's folders if there are more than ``MAX_FOLDERS``.

        Compaction starts at the first folder whose successors total at least half its size. If
        there is none, the last two folders are merged.
        """
        if len(folders) <= MAX_FOLDERS:
            return folders
        sizes = [
            Folder(self.spark, f"{self.path}/{folder}").size() for folder in folders
        ]
        candidates = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = next(candidates, len(folders) - 2)
        df = self._scan(folders[start:], template_df.schema)
        compacted = self._write(
            _get_latest_entries(df) if start else _get_active_rows(df), "_slot"
        )
        return sum(compacted.values(), folders[:start])

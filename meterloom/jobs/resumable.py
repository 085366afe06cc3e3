"""Scheduled load that can resume after any interruption and stores each run exactly once."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.functions.times import epoch_ms
from meterloom.jobs.ingest import ARCHIVED_COLUMNS
from meterloom.operators.flatten import RecordSchema
from meterloom.operators.rows import responses_to_rows
from meterloom.schemas import ENTITY_SCHEMA
from meterloom.sinks.json_export import read_raw_json, sink_raw_json
from meterloom.sources.http import require_credential
from meterloom.sources.replies import fetch, is_accepted, with_outcome
from meterloom.sources.requests import ListRequest, resolve_valid_runs
from meterloom.sources.transports import Transport
from meterloom.storage import Folder

_ARCHIVE_SCHEMA = """
    run_id bigint, ingested_at timestamp_ntz, space_id string, service_period_start_ms bigint,
    service_period_end_ms bigint, body string
"""


@dataclass(frozen=True)
class ResumableLoad:
    """Lands responses in batches, then appends each batch to a Parquet table and a JSON archive.

    All checkpoint state is in ``progress_path``: the numbered batches and a journal with start and
    completion markers for each batch's steps. An interrupted step anti-joins against its existing
    output on retry and writes only the missing rows. Only one load may run at a time.
    """

    spark: SparkSession
    progress_path: str
    table_path: str
    archive_path: str
    schema: RecordSchema = ENTITY_SCHEMA
    request: ListRequest = ListRequest()

    def run(
        self, runs: DataFrame, transport: Transport, credential: str | None
    ) -> None:
        """Load new runs and complete any steps still pending from a previous load."""
        self.land(runs, transport, credential)
        self.append_rows()
        self.archive_replies()

    def land(
        self, runs: DataFrame, transport: Transport, credential: str | None
    ) -> None:
        """Fetch responses for new runs and land them as a batch, including failed responses."""
        require_credential(credential)
        last_batch = self._last("landed")
        if Folder(self.spark, self._batch_path(last_batch + 1)).exists():
            # A previous load stopped before journaling this batch. Treat what it wrote as landed.
            last_batch += 1
            self._note_landed(last_batch)

        min_start_ms = (
            resolve_valid_runs(runs).agg(F.min(epoch_ms("started_at"))).first()[0]
        )
        if min_start_ms is None:
            return
        batches = range(1, last_batch + 1)
        recent_batches = batches[
            bisect_left(batches, min_start_ms, key=self._latest_start) :
        ]
        new_runs = runs.join(
            self._replies(*recent_batches).select("run_id"), "run_id", "left_anti"
        )
        if not resolve_valid_runs(new_runs).isEmpty():
            responses = with_outcome(
                fetch(new_runs, transport, credential, self.request)
            )
            responses.write.parquet(self._batch_path(last_batch + 1))
            self._note_landed(last_batch + 1)

    def append_rows(self) -> None:
        def append_batch(responses: DataFrame, is_retry: bool) -> None:
            rows = self._flat_rows(responses)
            if is_retry:
                missing = rows.join(
                    self.table(), ["run_id", "entity_index"], "left_anti"
                )
                rows = missing.select(*map(as_column, rows.columns))
            rows.write.mode("append").parquet(self.table_path)

        self._complete("append", append_batch)

    def archive_replies(self) -> None:
        def archive_batch(responses: DataFrame, is_retry: bool) -> None:
            if is_retry:
                responses = responses.join(self.archive(), "run_id", "left_anti")
            sink_raw_json(responses.select(*ARCHIVED_COLUMNS), self.archive_path)

        self._complete("archive", archive_batch)

    def table(self) -> DataFrame:
        """Read the flattened rows written so far, including their ``run_id``."""
        empty_df = self._flat_rows(self._replies())
        if not Folder(self.spark, self.table_path).has_data():
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.table_path)

    def archive(self) -> DataFrame:
        """Read the raw responses archived so far."""
        if not Folder(self.spark, self.archive_path).has_data():
            return self._replies().select(*ARCHIVED_COLUMNS)
        return read_raw_json(self.spark, self.archive_path, _ARCHIVE_SCHEMA)

    def _complete(
        self, step: str, write_batch: Callable[[DataFrame, bool], None]
    ) -> None:
        journal = self._journal()
        for batch in range(self._last(f"{step}-done") + 1, self._last("landed") + 1):
            is_retry = journal.holds(f"{batch}.{step}-begun")
            if not is_retry:
                journal.create(f"{batch}.{step}-begun")
            write_batch(self._replies(batch).filter(is_accepted()), is_retry)
            journal.create(f"{batch}.{step}-done")

    def _note_landed(self, batch: int) -> None:
        """Mark the batch landed with a start-time high-water mark, so later loads can skip it."""
        watermark = F.greatest(
            F.max(epoch_ms("ingested_at")), F.lit(self._latest_start(batch - 1))
        )
        self._journal().create(
            f"{batch}.landed", str(self._replies(batch).agg(watermark).first()[0])
        )

    def _latest_start(self, batch: int) -> int:
        return int(self._journal().read(f"{batch}.landed")) if batch else 0

    def _flat_rows(self, responses: DataFrame) -> DataFrame:
        return responses_to_rows(responses, self.schema, carry=["run_id"])

    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.progress_path}/journal")

    def _last(self, marker: str) -> int:
        return self._journal().last_number(lambda batch: f"{batch}.{marker}")

    def _batch_path(self, batch: int) -> str:
        return f"{self.progress_path}/landed/{batch}"

    def _replies(self, *batches: int) -> DataFrame:
        reader = self.spark.read.schema(f"{_ARCHIVE_SCHEMA}, outcome string")
        return reader.parquet(*map(self._batch_path, batches))

"""On-demand usage report. Queries the service without writing any table or export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.functions.periods import period_dates
from meterloom.operators.flatten import RecordSchema, flatten_nested
from meterloom.operators.ranking import top_k
from meterloom.operators.records import explode_records_with_fallback
from meterloom.schemas import ENTITY_SCHEMA, PERIOD_END, PERIOD_START, RAW_COLUMN
from meterloom.sources.replies import (
    HTTP_ERROR,
    fetch,
    is_accepted,
    with_outcome_and_records,
)
from meterloom.sources.requests import ListRequest, resolve_valid_runs
from meterloom.sources.transports import Transport


def build_usage_report(
    runs: DataFrame,
    transport: Transport,
    credential: str | None,
    request: ListRequest = ListRequest(),
    schema: RecordSchema | None = ENTITY_SCHEMA,
    explain_failures: bool = False,
) -> DataFrame:
    """Return the period and top entities for the latest run of each space.

    A run with no entities produces one fallback row with index -1. So does a failed run, with
    ``failure`` set; the report never falls back to an earlier run. ``explain_failures`` appends
    the error message or response body to that column.
    """
    latest_first = [F.desc("started_at"), F.desc("run_id")]
    latest_runs = top_k(resolve_valid_runs(runs), ["space_id"], latest_first, 1).select(
        *runs.columns
    )
    status = F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    failure = F.when(F.col("outcome") == HTTP_ERROR, status).when(
        ~is_accepted(), F.col("outcome")
    )
    if explain_failures:
        cause = F.coalesce("error_text", "body", F.lit("nothing came back"))
        failure = F.concat(failure, F.lit(": "), cause)
    responses = with_outcome_and_records(
        fetch(latest_runs, transport, credential, request)
    ).select(
        "space_id",
        period_dates(PERIOD_START, PERIOD_END)["period_label"].alias("period_label"),
        failure.alias("failure"),
        "body",
        "records",
    )
    rows = flatten_nested(
        explode_records_with_fallback(responses).drop(RAW_COLUMN), "record", schema
    )
    return rows.select(*map(as_column, rows.drop("failure").columns), "failure")

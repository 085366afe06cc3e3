"""Convert raw responses with arbitrary schemas into flattened entity rows.

A response is a row with an ``ingested_at`` timestamp, ``space_id``, both period bounds and ``body``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import as_column
from meterloom.functions.envelopes import RECORD_KEYS, extract_records
from meterloom.functions.times import iso_timestamp, to_utc
from meterloom.operators.flatten import RecordSchema, flatten_nested
from meterloom.operators.inference import (
    NAME_CLASH,
    find_colliding_paths,
    flatten_by_name,
)
from meterloom.operators.records import (
    body_error_reason,
    explode_records_with_fallback,
    with_evaluated,
    with_records,
)
from meterloom.schemas import METADATA_COLUMNS, RAW_COLUMN, RUN_COLUMNS
from meterloom.storage import materialize

log = logging.getLogger(__name__)


def _select_with_run_metadata(responses: DataFrame, *columns: str) -> DataFrame:
    selected = to_utc(responses.select(*RUN_COLUMNS, *columns), "ingested_at")
    return selected.withColumn("ingested_at", iso_timestamp("ingested_at"))


def _reorder_columns(df: DataFrame) -> DataFrame:
    data_columns = (
        name for name in df.columns if name not in (*METADATA_COLUMNS, RAW_COLUMN)
    )
    return df.select(*METADATA_COLUMNS, *map(as_column, data_columns), RAW_COLUMN)


def materialize_parsed_responses(
    parsed: DataFrame,
    should_load: Column,
    audit_info: Column,
    schema: RecordSchema | None,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Materialize responses with parsed ``records`` in one write, so no body is parsed again.

    Returns two DataFrames: the flattened rows of the responses where ``should_load`` is true, and
    the fields of the ``audit_info`` struct for each response where it is not null.
    """
    derived_columns = {
        "_note": audit_info,
        "records": F.when(should_load, F.col("records")),
    }
    with_metadata = _select_with_run_metadata(
        parsed.withColumns(derived_columns), *carry, "body", *derived_columns
    )
    # Move the audit info to its own row before exploding to avoid copying it to every record.
    is_audit_row = F.col("_is_note")
    split_rows = (
        with_metadata.withColumn("_is_note", F.explode(F.lit([True, False])))
        .withColumn("_note", F.when(is_audit_row, F.col("_note")))
        .withColumn("records", F.when(~is_audit_row, F.col("records")))
        .filter(F.col("_note").isNotNull() | F.col("records").isNotNull())
    )
    exploded = explode_records_with_fallback(split_rows)
    materialized = materialize(
        exploded if schema is None else flatten_nested(exploded, "record", schema)
    )
    rows = materialized.filter(~is_audit_row).drop("_note", "_is_note")
    audit_rows = materialized.filter(is_audit_row).select("_note.*")
    return (
        _reorder_columns(flatten_by_name(rows) if schema is None else rows),
        audit_rows,
    )


def route_responses(
    responses: DataFrame,
    schema: RecordSchema | None = None,
    keys: Sequence[str] = RECORD_KEYS,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the flattened rows and the rejected responses from a single materialized parse.

    A rejected response keeps all its columns and gains a ``reason``: missing_body, invalid_json
    or, without a ``schema``, name_clash, with the colliding paths listed in ``clashing_paths``.
    """
    parsed = with_evaluated(responses, "records", extract_records("body", keys))
    reason = body_error_reason(F.col("records").isNotNull())
    detail_columns = []
    if schema is None:
        parsed = with_evaluated(
            parsed, "clashing_paths", find_colliding_paths("records")
        )
        reason = reason.when(F.array_size("clashing_paths") > 0, NAME_CLASH)
        detail_columns = ["clashing_paths"]
    rejection = F.struct(
        *map(as_column, responses.columns), reason.alias("reason"), *detail_columns
    )
    return materialize_parsed_responses(
        parsed, reason.isNull(), F.when(reason.isNotNull(), rejection), schema, carry
    )


def responses_to_rows(
    responses: DataFrame,
    schema: RecordSchema | None = None,
    keys: Sequence[str] = RECORD_KEYS,
    carry: Sequence[str] = (),
    quarantine_path: str | None = None,
) -> DataFrame:
    """Return one row per entity, or one fallback row for a response with no entities.

    The output has the five metadata columns, the passthrough response columns named in ``carry``,
    the entity's fields and ``response_json``. Without a ``schema``, there is a column for every
    field name in any record.

    Responses with invalid JSON produce no rows. Without a schema, neither do responses with
    colliding field names. Rejected responses are appended to ``quarantine_path`` and never block
    the others. With a schema and no quarantine, this is a single pass with no shuffle and also
    works on streaming DataFrames.
    """
    if schema is not None and not quarantine_path:
        exploded = explode_records_with_fallback(
            with_records(_select_with_run_metadata(responses, *carry, "body"), keys)
        )
        return _reorder_columns(flatten_nested(exploded, "record", schema))

    rows, rejected = route_responses(responses, schema, keys, carry)
    if quarantine_path:
        rejected.write.mode("append").parquet(quarantine_path)
    elif collision_count := rejected.filter(F.col("reason") == NAME_CLASH).count():
        log.warning(
            "Left out %d replies whose field names clash; set quarantine_path.",
            collision_count,
        )
    return rows

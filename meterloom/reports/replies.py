"""Profiling reports on landed API responses: envelopes, items, fields and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.documents import (
    JsonPath,
    array_at,
    cast_member,
    with_parsed_json,
    json_type,
    member,
    serialize_json,
    typed_member,
)
from meterloom.functions.envelopes import (
    INVALID_ENVELOPE,
    RECORD_KEYS,
    detect_envelope,
    extract_parsed_records,
)
from meterloom.functions.leaves import leaf_name
from meterloom.functions.numbers import coalesce_zero
from meterloom.functions.times import utc_day
from meterloom.operators.copies import deduplicate_and_repartition
from meterloom.operators.flatten import Field, RecordSchema, get_schema_fields
from meterloom.operators.inference import infer_record_schema, leaf_paths
from meterloom.operators.names import find_name_collisions
from meterloom.operators.records import (
    explode_leaves,
    explode_records,
    explode_leaves_by_shape,
    with_evaluated,
    with_records,
)
from meterloom.operators.usage import LIST_LIMIT
from meterloom.operators.versions import compare_versions, has_changed, presence_label
from meterloom.schemas import ENTITY_SCHEMA, METADATA_COLUMNS, RAW_COLUMN
from meterloom.storage import checkpoint, spread


def deduplicate_bodies(responses: DataFrame) -> DataFrame:
    """Return ``response_id`` and ``body``, deduplicated by ``response_id``."""
    return deduplicate_and_repartition(
        responses.select("response_id", "body"), "response_id"
    ).drop("copies")


def _parse_body(keys: Sequence[str]) -> Column:
    """Parse a valid body once and return a struct of its ``envelope`` and ``records``."""

    def build_struct(doc: Column, root: JsonPath) -> Column:
        envelope = detect_envelope(doc, keys, root)
        records = extract_parsed_records("body", doc, keys, root)
        return F.struct(envelope.alias("envelope"), records.alias("records"))

    return with_parsed_json("body", build_struct)


def extract_items(responses: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Extract each response item's full JSON and position, for consumers with their own schema."""
    parsed = with_evaluated(deduplicate_bodies(responses), "opened", _parse_body(keys))
    return explode_records(parsed.select("response_id", "opened.*")).select(
        "response_id",
        "entity_index",
        "envelope",
        json_type("record").alias("item_type"),
        typed_member("record", ["id"], "bigint").alias("id"),
        serialize_json("record").alias("item_json"),
    )


def leaf_cells(responses: DataFrame) -> DataFrame:
    """Return one row per record field. This long format needs no schema and allows new fields."""
    leaves = explode_leaves(
        explode_records(with_records(deduplicate_bodies(responses)).drop("body"))
    )
    field_metadata = F.struct(
        leaf_name("path").alias("column_name"), json_type("value").alias("value_type")
    )
    value_type = F.col("value_type")
    value_columns = {
        "text_value": F.when(
            value_type.isin("string", "boolean"), cast_member("value", (), "string")
        ),
        "number_value": F.when(
            value_type == "number", cast_member("value", (), "double")
        ),
        "array_size": F.when(
            value_type == "array", F.array_size(array_at("value")).cast("bigint")
        ),
        "array_json": F.when(value_type == "array", serialize_json("value")),
    }
    return (
        leaves.select("*", F.inline(F.array(field_metadata)))
        .filter(~F.col("column_name").isin(*METADATA_COLUMNS))
        .withColumns(value_columns)
        .drop("value")
    )


def field_catalogue(responses: DataFrame) -> DataFrame:
    """List every field path with its name, type and frequency, to help define a schema."""
    records = with_records(deduplicate_bodies(responses)).select(
        F.explode("records").alias("record")
    )
    return infer_record_schema(records)


def name_collisions(responses: DataFrame) -> DataFrame:
    """Find flattened column names in each response that are reserved or shared by several paths."""
    reserved_names = (*METADATA_COLUMNS, RAW_COLUMN)
    collision_type = F.when(
        F.col("column_name").isin(*reserved_names), "reserved"
    ).otherwise("duplicate")
    return (
        with_records(spread(responses.select("response_id", "body")))
        .select(
            "response_id",
            F.inline(find_name_collisions(leaf_paths("records"), reserved_names)),
        )
        .withColumnRenamed("name", "column_name")
        .groupBy("response_id", "column_name")
        .agg(
            collision_type.alias("problem"),
            F.count_distinct("path").alias("path_count"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
    )


def _daily_field_types(responses: DataFrame) -> DataFrame:
    dated_responses = spread(responses).select(
        utc_day("ingested_at").alias("change_day"), "body"
    )
    records = with_records(dated_responses).select(
        "change_day", F.explode("records").alias("record")
    )
    leaves = explode_leaves_by_shape(records, "record", "change_day")
    observed_types = leaves.select(
        "change_day", "path", json_type("value").alias("type")
    )
    non_null_types = F.array_join(
        F.array_remove(F.sort_array(F.collect_list("type")), "null"), ","
    )
    types = F.when(non_null_types == "", "null").otherwise(non_null_types)
    return (
        observed_types.distinct()
        .groupBy("change_day", "path")
        .agg(types.alias("types"))
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Detect fields added, removed or retyped each day, relative to the prior day with fields."""
    daily_types = checkpoint(_daily_field_types(responses))
    days = daily_types.agg(F.sort_array(F.collect_set("change_day")).alias("days"))
    linked_days = days.select(
        "days", F.posexplode("days").alias("at", "change_day")
    ).select(
        "change_day",
        F.get("days", F.col("at") - 1).alias("previous"),
        F.get("days", F.col("at") + 1).alias("next"),
    )
    compared = compare_versions(
        daily_types, linked_days, [], "change_day", "path", "types"
    )
    return compared.filter(has_changed()).select(
        "change_day",
        "path",
        presence_label("added", "removed", "retyped").alias("change_type"),
        F.col("value_before").alias("types_before"),
        F.col("value_after").alias("types_after"),
    )


def mistyped_values(
    responses: DataFrame, schema: RecordSchema = ENTITY_SCHEMA
) -> DataFrame:
    """Count the values that a load with ``schema`` stores as null, by day, column and JSON type.

    Loads never fail on a type mismatch, so this report surfaces the resulting data loss.
    """

    def check_field_type(field: Field) -> Column:
        source_types = (
            F.nullif(json_type(member("record", path)), F.lit("null"))
            for path in field.paths
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.column_type).alias("column_type"),
            F.when(field.from_json("record").isNull(), F.coalesce(*source_types)).alias(
                "found_type"
            ),
        )

    dated_responses = responses.select(
        utc_day("ingested_at").alias("ingest_day"), "response_id", "body"
    )
    type_checks = F.inline(F.array(*map(check_field_type, get_schema_fields(schema))))
    return (
        explode_records(with_records(spread(dated_responses)).drop("body"))
        .select("ingest_day", "response_id", "entity_index", type_checks)
        .filter(F.col("found_type").isNotNull())
        .distinct()
        .groupBy("ingest_day", "column_name", "column_type", "found_type")
        .agg(
            F.count("*").alias("value_count"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def envelope_census(responses: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Count responses, spaces, records, fallbacks and lists at the limit, by day and envelope."""
    response_stats = with_evaluated(
        spread(responses), "opened", _parse_body(RECORD_KEYS)
    ).select(
        "response_id",
        utc_day("ingested_at").alias("ingest_day"),
        "space_id",
        F.coalesce("opened.envelope", F.lit(INVALID_ENVELOPE)).alias("envelope"),
        F.array_size("opened.records").alias("records"),
    )
    # Deduplicate after the projection, when rows are small, to avoid shuffling response bodies.
    return (
        response_stats.distinct()
        .groupBy("ingest_day", "envelope")
        .agg(
            F.count("*").alias("response_count"),
            F.count_distinct("space_id").alias("space_count"),
            F.sum(coalesce_zero("records")).alias("record_count"),
            F.count_if(F.col("records") == 0).alias("fallback_count"),
            F.count_if(F.col("records") >= limit).alias("full_count"),
        )
    )

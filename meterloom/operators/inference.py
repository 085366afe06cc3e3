"""Infer column names and types from all records, without sampling."""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column, let
from meterloom.functions.documents import cast_member, is_object
from meterloom.functions.leaves import (
    compatible_type_mask,
    leaf_name,
    narrowest_type,
    record_leaves,
)
from meterloom.operators.names import find_name_collisions, parse_json_pointer
from meterloom.operators.records import explode_leaves_by_shape
from meterloom.schemas import METADATA_COLUMNS, RAW_COLUMN

NAME_CLASH = "name_clash"


def _infer_column_type() -> Column:
    return narrowest_type(F.bit_and(compatible_type_mask("value"))).alias("column_type")


def infer_record_schema(df: DataFrame, record: str = "record") -> DataFrame:
    """Return one row per leaf path of a variant column, with its column name, type and counts."""
    null_count = F.when(F.is_variant_null("value"), F.col("records")).otherwise(0)
    return (
        explode_leaves_by_shape(df, record)
        .groupBy("path")
        .agg(
            leaf_name("path").alias("column_name"),
            _infer_column_type(),
            F.sum("records").alias("record_count"),
            F.sum(null_count).alias("null_count"),
        )
    )


def _extract_leaf(record: str, path: str, column_type: str) -> Column:
    """Extract a leaf as ``column_type``. Objects yield null, since they get their own columns."""
    keys = parse_json_pointer(path)
    value = cast_member(record, keys, column_type)
    return F.when(~is_object(record, keys), value) if column_type == "string" else value


def _replace_record(
    df: DataFrame, record: str, leaf_columns: dict[str, Column]
) -> DataFrame:
    other_columns = [as_column(name) for name in df.columns if name != record]
    return df.select(
        *other_columns, *(column.alias(name) for name, column in leaf_columns.items())
    )


def flatten_inferred(df: DataFrame, record: str = "record") -> DataFrame:
    """Replace a variant column with one typed column per leaf path, sorted by name.

    If a name collides with a more frequent path, another column or the run metadata, the column
    gets the first available suffix: ``_2``, ``_3`` and so on.
    """
    leaves = infer_record_schema(df, record).collect()
    used_names = {
        name.lower() for name in (*df.columns, *METADATA_COLUMNS) if name != record
    }
    inferred_names = {leaf.column_name.lower() for leaf in leaves}
    leaf_columns = {}
    for leaf in sorted(leaves, key=lambda leaf: (-leaf.record_count, leaf.path)):
        suffixed = (f"{leaf.column_name}_{suffix}" for suffix in count(2))
        candidates = chain(
            [leaf.column_name], (n for n in suffixed if n.lower() not in inferred_names)
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        leaf_columns[name] = _extract_leaf(record, leaf.path, leaf.column_type)
    return _replace_record(
        df, record, {name: leaf_columns[name] for name in sorted(leaf_columns)}
    )


def flatten_by_name(df: DataFrame, record: str = "record") -> DataFrame:
    """Replace a variant column with one typed column per leaf name.

    Paths whose names match case-insensitively share a column under the name that sorts first, so a
    field stays in one column when the service changes its casing. A single record must not contain
    two such paths. Leaves named like the run metadata or another column are dropped.
    """
    inferred_schema = (
        explode_leaves_by_shape(df, record)
        .groupBy(F.lower(leaf_name("path")).alias("key"))
        .agg(
            F.min(leaf_name("path")).alias("column_name"),
            _infer_column_type(),
            F.collect_set("path").alias("paths"),
        )
        .filter(
            ~F.col("key").isin(
                *METADATA_COLUMNS, *map(str.lower, df.drop(record).columns)
            )
        )
        .drop("key")
    )
    leaf_columns = {
        name: F.coalesce(*(_extract_leaf(record, path, column_type) for path in paths))
        for name, column_type, paths in sorted(inferred_schema.collect())
    }
    return _replace_record(df, record, leaf_columns)


def leaf_paths(records: ColumnOrName) -> Column:
    """Return the leaf paths in an array of records, traversing one record per distinct schema."""
    records = as_column(records)

    def get_first_per_schema(schemas: Column) -> Column:
        positions = F.transform(
            F.array_distinct(schemas), lambda schema: F.array_position(schemas, schema)
        )
        return F.transform(positions, lambda pos: records[pos - 1])

    representatives = let(
        F.transform(records, lambda record: F.schema_of_variant(record)),
        get_first_per_schema,
    )
    return F.flatten(F.array_compact(F.transform(representatives, record_leaves)))[
        "path"
    ]


def find_colliding_paths(records: ColumnOrName) -> Column:
    """Return the paths in ``records`` whose names collide with each other or the raw column."""
    collisions = find_name_collisions(leaf_paths(records), [RAW_COLUMN])
    return F.filter(collisions, lambda entry: ~entry["name"].isin(*METADATA_COLUMNS))[
        "path"
    ]

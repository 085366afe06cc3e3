"""Flatten nested struct or JSON variant records into top-level columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from meterloom.functions.columns import as_column
from meterloom.functions.documents import typed_member
from meterloom.functions.numbers import STORED_DIGITS, round_finite
from meterloom.operators.inference import flatten_inferred
from meterloom.operators.names import flat_name, to_json_pointer, require_distinct_names
from meterloom.schemas import METADATA_COLUMNS

Keys = tuple[str, ...]


@dataclass(frozen=True)
class Field:
    """A flattened column, read from the first of ``paths`` that holds a value of its type."""

    name: str
    column_type: str
    paths: tuple[Keys, ...]

    @classmethod
    def at(cls, keys: Keys, column_type: str) -> Field:
        return cls(flat_name(keys), column_type, (keys,))

    def from_json(self, record: str) -> Column:
        return F.coalesce(
            *(typed_member(record, keys, self.column_type) for keys in self.paths)
        )

    def from_struct(self, record: str) -> Column:
        return F.coalesce(
            *(reduce(getitem, keys, as_column(record)) for keys in self.paths)
        )


# A nested schema, as a DDL string or a StructType, or an explicit list of flattened fields.
RecordSchema = str | StructType | Sequence[Field]


def _leaf_fields(struct: StructType, parent_keys: Keys = ()) -> Iterator[Field]:
    for field in struct:
        keys = (*parent_keys, field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaf_fields(field.dataType, keys)
        else:
            yield Field.at(keys, field.dataType.simpleString())


def get_schema_fields(schema: RecordSchema) -> list[Field]:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return list(_leaf_fields(schema) if isinstance(schema, StructType) else schema)


def _resolve_fields(schema: RecordSchema, other_columns: Iterable[str]) -> list[Field]:
    """Return the fields not overridden by run metadata, raising on name collisions."""
    fields = [
        field
        for field in get_schema_fields(schema)
        if field.name.lower() not in METADATA_COLUMNS
    ]
    require_distinct_names(
        [(name, f"column {name}") for name in other_columns]
        + [(field.name, to_json_pointer(field.paths[0])) for field in fields]
    )
    return fields


def flatten_nested(
    df: DataFrame, record: str = "record", schema: RecordSchema | None = None
) -> DataFrame:
    """Replace the struct or variant column ``record`` with one column per leaf, at any depth.

    Arrays are not exploded. A non-object record keeps its row, with null fields. Variants are read
    using ``schema``; without one, ``flatten_inferred`` creates a column for every leaf it finds.

    Declared leaves named like a metadata column are dropped, because run metadata takes precedence.
    Raises ``ColumnNameClash`` if a declared leaf's name collides with another leaf or column.
    """
    record_type = df.schema[record].dataType
    is_struct = isinstance(record_type, StructType)
    if schema is None and not is_struct:
        return flatten_inferred(df, record)

    extract = Field.from_struct if is_struct else Field.from_json
    other_columns = [name for name in df.columns if name != record]
    fields = _resolve_fields(record_type if schema is None else schema, other_columns)
    return df.select(
        *map(as_column, other_columns),
        *(extract(f, record).alias(f.name) for f in fields),
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores. Raises ``ColumnNameClash`` on a collision."""
    renamed = [(flat_name((name,)), name) for name in df.columns]
    require_distinct_names(renamed)
    return df.toDF(*(name for name, _ in renamed))


def align_sparse_records(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    return isinstance(data_type, (DoubleType, FloatType))


def _normalize_value(value: Column, data_type: DataType, digits: int) -> Column:
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            _normalize_value(value[f.name], f.dataType, digits).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _normalize_value(item, data_type.elementType, digits)
        )
    if isinstance(data_type, MapType):
        item_type = data_type.valueType
        return F.transform_values(
            value, lambda _, item: _normalize_value(item, item_type, digits)
        )
    return round_finite(value, digits)


def normalize_values(df: DataFrame, digits: int = STORED_DIGITS) -> DataFrame:
    """Round all floats to ``digits`` decimals and null out non-finite values, for JSON and CSV."""
    return df.select(
        *(
            _normalize_value(as_column(f.name), f.dataType, digits).alias(f.name)
            for f in df.schema
        )
    )

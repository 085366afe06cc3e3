"""Strict JSON parsing and serialization using Spark variants."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column, let
from meterloom.functions.numbers import round_finite

# Path to a nested value, as a sequence of object keys and array indices.
JsonPath = Sequence[str | int]

# Variant types accepted by each column type, as named by ``variant_type_name``.
ACCEPTED_VARIANT_TYPES = {
    "string": ("STRING",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "array<bigint>": ("ARRAY<VOID>", "ARRAY<BIGINT>"),
    "array<double>": ("ARRAY<VOID>", "ARRAY<BIGINT>", "ARRAY<DECIMAL", "ARRAY<DOUBLE>"),
    "array<boolean>": ("ARRAY<VOID>", "ARRAY<BOOLEAN>"),
    "array<string>": ("ARRAY<VOID>", "ARRAY<STRING>"),
}


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Parse ``[text, sentinel]`` as JSON and return the parsed array and the expected sentinel.

    Spark's parser ignores trailing content after the first value. The sentinel, a hash of the
    text, is the second element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return F.try_parse_json(wrapped), sentinel


def is_valid_json(text: ColumnOrName) -> Column:
    """Check that the text is exactly one standard JSON value with no duplicate object keys."""
    parsed, sentinel = _parse_with_sentinel(as_column(text))
    return member(parsed, [1], "bigint").eqNullSafe(sentinel)


def with_parsed_json(
    text: ColumnOrName, extract: Callable[[Column, JsonPath], Column]
) -> Column:
    """Parse ``text`` once and return ``extract(value, root)``, or null if the JSON is invalid.

    The document is at path ``root`` within ``value``. Reading it in place avoids a copy.
    """
    parsed, sentinel = _parse_with_sentinel(as_column(text))
    return let(
        parsed,
        lambda value: F.when(
            member(value, [1], "bigint") == sentinel, extract(value, [0])
        ),
    )


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse JSON text into a variant, returning SQL null if it is invalid."""
    return with_parsed_json(text, member)


def variant_type_name(value: ColumnOrName) -> Column:
    """Return a variant's Spark type name, truncated before any decimal precision."""
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def serialize_json(value: ColumnOrName) -> Column:
    """Serialize a struct, array, map or variant to compact JSON, keeping nulls and non-ASCII text."""
    return F.to_json(as_column(value), {"ignoreNullFields": "false"})


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: "object", "array", "string", "number", "boolean" or "null"."""
    type_by_prefix = F.expr(
        "map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null',"
        " 'BI', 'number', 'DE', 'number', 'DO', 'number')"
    )
    return type_by_prefix[F.substring(F.schema_of_variant(value), 1, 2)]


def member(value: ColumnOrName, steps: JsonPath, as_type: str = "variant") -> Column:
    """Return the value at the case-sensitive path ``steps``, or null if it is missing."""
    value, path = as_column(value), "$"
    for step in steps:
        if isinstance(step, int):
            path += f"[{step}]"
        elif '"' not in step:
            path += f'["{step}"]'
        else:
            # Variant paths cannot escape quotes, so use a map lookup for this key.
            value = F.try_variant_get(value, path, "map<string,variant>")[step]
            path = "$"
    return F.try_variant_get(value, path, as_type)


def array_at(value: ColumnOrName, steps: JsonPath = ()) -> Column:
    """Return the array at path ``steps``, or null if the value is not an array."""
    return member(value, steps, "array<variant>")


def object_at(value: ColumnOrName, steps: JsonPath = ()) -> Column:
    """Return the object at path ``steps`` as a map, or null if the value is not an object."""
    return member(value, steps, "map<string,variant>")


def is_array(value: ColumnOrName, steps: JsonPath = ()) -> Column:
    # Casting to empty structs checks the type without copying any data.
    return member(value, steps, "array<struct<>>").isNotNull()


def is_object(value: ColumnOrName, steps: JsonPath = ()) -> Column:
    return member(value, steps, "struct<>").isNotNull()


def cast_member(value: ColumnOrName, steps: JsonPath, column_type: str) -> Column:
    """Cast the value at ``steps`` to ``column_type``. Non-strings cast to string become JSON."""
    cast_value = member(value, steps, column_type)
    if column_type == "double":
        return round_finite(cast_value)
    if column_type == "array<double>":
        return F.transform(cast_value, lambda element: round_finite(element))
    return cast_value


def typed_member(value: ColumnOrName, steps: JsonPath, column_type: str) -> Column:
    """Return the value at path ``steps`` if its JSON type matches ``column_type``, else null.

    Types are not coerced: neither ``"7"`` nor ``7.0`` is a bigint, and ``7`` is not a string.
    """
    if column_type not in ACCEPTED_VARIANT_TYPES:
        raise ValueError(
            f"JSON fields have the types {list(ACCEPTED_VARIANT_TYPES)}, not {column_type}."
        )
    is_compatible = variant_type_name(member(value, steps)).isin(
        *ACCEPTED_VARIANT_TYPES[column_type]
    )
    return F.when(is_compatible, cast_member(value, steps, column_type))

"""Extract JSON leaves (non-object values at any depth) and derive their paths, names and types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.functions.documents import (
    ACCEPTED_VARIANT_TYPES,
    is_object,
    variant_type_name,
    object_at,
)

# Non-string column types, narrowest first. This order defines the bit positions in a type mask.
_COLUMN_TYPES = tuple(name for name in ACCEPTED_VARIANT_TYPES if name != "string")

# Nesting levels traversed by unrolled expressions. Deeper levels fall back to a slower loop.
_UNROLLED_LEVELS = 2
_STRING_OR_BRACE = r'"(?:[^"\\]++|\\.)*+"|([{}])'

_Visitor = Callable[[Column, Column], Column]


def _as_leaf(path: Column, value: Column) -> Column:
    return F.array(F.struct(path.alias("path"), value.alias("value")))


def _visit_members(path: Column, value: Column, visitor: _Visitor) -> Column:
    """Apply ``visitor`` to each object member and concatenate the results; null for non-objects."""

    def visit_member(entry: Column) -> Column:
        key = F.replace(
            F.replace(entry["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
        )
        return visitor(F.concat_ws("/", path, key), entry["value"])

    return F.flatten(F.transform(F.map_entries(object_at(value)), visit_member))


def _object_depth(value: Column) -> Column:
    """Compute the maximum object nesting depth from the JSON text's braces; 0 for non-objects."""

    def track_depth(acc: Column, brace: Column) -> Column:
        depth = acc[0] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)
        return F.array(depth, F.greatest(depth, acc[1]))

    text = F.when(is_object(value), value.cast("string")).otherwise("")
    braces = F.regexp_extract_all(text, F.lit(_STRING_OR_BRACE))
    return F.aggregate(braces, F.lit([0, 0]), track_depth)[1]


def _expand_leaves_iteratively(path: Column, value: Column) -> Column:
    """Expand nested objects one level per iteration, up to the value's nesting depth."""

    def expand_level(nodes: Column, _iteration: Column) -> Column:
        def expand_node(node: Column) -> Column:
            return F.coalesce(
                _visit_members(node["path"], node["value"], _as_leaf), F.array(node)
            )

        return F.flatten(F.transform(nodes, expand_node))

    iterations = F.array_repeat(F.lit(0), _object_depth(value))
    return F.aggregate(iterations, _as_leaf(path, value), expand_level)


def _build_leaf_visitor(levels: int) -> _Visitor:
    if levels == 0:
        return _expand_leaves_iteratively
    return lambda path, value: F.coalesce(
        _visit_members(path, value, _build_leaf_visitor(levels - 1)),
        _as_leaf(path, value),
    )


def record_leaves(record: ColumnOrName) -> Column:
    """Return a record's leaves as an array of ``(path, value)`` structs; null for non-objects.

    Paths are JSON Pointers. Arrays and nulls count as leaves, and empty objects produce none.
    """
    return _visit_members(
        F.lit(""), as_column(record), _build_leaf_visitor(_UNROLLED_LEVELS)
    )


def leaf_name(path: ColumnOrName) -> Column:
    """Convert a JSON Pointer to a column name, using ``_`` to join keys and replace dots."""
    joined = F.translate(F.substr(as_column(path), F.lit(2)), "/.", "__")
    return F.replace(
        F.replace(joined, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
    )


def _type_bitmask(variant_type: str) -> int:
    flags = (
        variant_type == "VOID" or variant_type in ACCEPTED_VARIANT_TYPES[name]
        for name in _COLUMN_TYPES
    )
    return sum(is_compatible << bit for bit, is_compatible in enumerate(flags))


def compatible_type_mask(value: ColumnOrName) -> Column:
    """Return a bitmask of the column types that can hold a value. Aggregate with ``bit_and``."""
    variant_types = sorted({"VOID"}.union(*ACCEPTED_VARIANT_TYPES.values()))
    entries = ", ".join(f"'{name}', {_type_bitmask(name)}" for name in variant_types)
    return F.coalesce(F.expr(f"map({entries})")[variant_type_name(value)], F.lit(0))


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest column type in ``type_mask``.

    Fall back to ``string`` for mixed types, or if only nulls or empty arrays were seen.
    """
    narrowest = F.when(
        type_mask.isin(0, _type_bitmask("VOID"), _type_bitmask("ARRAY<VOID>")), "string"
    )
    for bit, name in enumerate(_COLUMN_TYPES):
        narrowest = narrowest.when(type_mask.bitwiseAND(1 << bit) != 0, name)
    return narrowest

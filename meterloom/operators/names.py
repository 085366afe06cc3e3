"""Build flattened column names and detect collisions between them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import let
from meterloom.functions.leaves import leaf_name


class ColumnNameClash(ValueError):
    """Raised when two different fields map to the same column name."""


def flat_name(keys: Sequence[str]) -> str:
    return "_".join(keys).replace(".", "_")


def to_json_pointer(keys: Sequence[str]) -> str:
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in keys)


def parse_json_pointer(path: str) -> list[str]:
    return [key.replace("~1", "/").replace("~0", "~") for key in path.split("/")[1:]]


def require_distinct_names(name_origin_pairs: Iterable[tuple[str, str]]) -> None:
    """Raise if two ``(column name, origin)`` pairs share a name. Case-insensitive, like Spark."""
    origins: dict[str, str] = {}
    for name, origin in name_origin_pairs:
        if name.lower() in origins:
            raise ColumnNameClash(
                f"{origins[name.lower()]} and {origin} both give column {name}."
            )
        origins[name.lower()] = origin


def find_name_collisions(paths: Column, reserved: Sequence[str]) -> Column:
    """Find the distinct leaf paths in an array whose column name is shared or ``reserved``.

    Returns ``(name, path)`` structs in ascending order, with the name in lowercase.
    """

    def to_entry(path: Column) -> Column:
        return F.struct(F.lower(leaf_name(path)).alias("name"), path.alias("path"))

    def filter_collisions(sorted_entries: Column) -> Column:
        def has_collision(entry: Column, index: Column) -> Column:
            adjacent_names = (
                F.get(sorted_entries, index + offset)["name"] for offset in (-1, 1)
            )
            return entry["name"].isin(*adjacent_names, *reserved)

        return F.filter(sorted_entries, has_collision)

    return let(
        F.sort_array(F.transform(F.array_distinct(paths), to_entry)), filter_collisions
    )

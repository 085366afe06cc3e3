"""Extract records from any of the service's response envelope formats.

``body`` is the raw response text. ``doc`` is a variant holding the parsed body at path ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column, let
from meterloom.functions.documents import (
    JsonPath,
    array_at,
    with_parsed_json,
    is_array,
    is_object,
    object_at,
)

# Top-level keys that may contain the records array, in priority order.
RECORD_KEYS = (
    "results",
    "entities",
    "topEntities",
    "items",
    "workflowResults",
    "workflowUsageResults",
    "records",
)
# Top-level key of the envelope that groups records into buckets.
RECORD_MAP_KEY = "recordMap"

INVALID_ENVELOPE = "invalid"


def _empty_records() -> Column:
    return F.array().cast("array<variant>")


def extract_root_array(doc: ColumnOrName, root: JsonPath = ()) -> Column:
    """Return the document's elements if it is a top-level array, else null."""
    return array_at(doc, root)


def extract_priority_key(
    doc: ColumnOrName, keys: Sequence[str] = RECORD_KEYS, root: JsonPath = ()
) -> Column:
    """Return the first array found under the top-level ``keys`` (even if empty), else null."""
    return F.coalesce(*(array_at(doc, [*root, key]) for key in keys), F.lit(None))


def _argsort(values: Column) -> Column:
    """Return the indices that would sort an array in ascending order."""
    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("at"))
    )
    return F.sort_array(indexed)["at"]


def _values_in_document_order(members: Column, text: Column) -> Column:
    """Return a parsed object's values in the key order of its original JSON text."""
    index_pairs = F.arrays_zip(
        _argsort(F.json_object_keys(text)).alias("written"),
        _argsort(F.map_keys(members)).alias("parsed"),
    )
    return F.transform(
        F.sort_array(index_pairs)["parsed"], lambda i: F.map_values(members)[i]
    )


def _extract_parsed_record_map(
    body: ColumnOrName, doc: Column, root: JsonPath
) -> Column:
    # Variants preserve values but sort object keys, so recover the key order from the raw text.
    raw_buckets = F.from_json(
        as_column(body), f"struct<{RECORD_MAP_KEY}: map<string,string>>"
    )

    def flatten_buckets(buckets: Column) -> Column:
        def extract_bucket(bucket: Column) -> Column:
            value = buckets[bucket["key"]]
            values = let(
                object_at(value),
                lambda obj: _values_in_document_order(obj, bucket["value"]),
            )
            return F.coalesce(
                array_at(value), F.when(is_object(value), values), _empty_records()
            )

        ordered_buckets = F.map_entries(raw_buckets[RECORD_MAP_KEY])
        return F.when(
            buckets.isNotNull(), F.flatten(F.transform(ordered_buckets, extract_bucket))
        )

    return let(object_at(doc, [*root, RECORD_MAP_KEY]), flatten_buckets)


def extract_record_map(body: ColumnOrName) -> Column:
    """Flatten the record map's buckets in document order; null if there is no record map.

    Array buckets contribute their elements and object buckets their values. Others are ignored.
    """
    return with_parsed_json(
        body, lambda doc, root: _extract_parsed_record_map(body, doc, root)
    )


def extract_parsed_records(
    body: ColumnOrName,
    doc: Column,
    keys: Sequence[str] = RECORD_KEYS,
    root: JsonPath = (),
) -> Column:
    """Extract records from a valid, already parsed body. See ``extract_records``."""
    return F.coalesce(
        extract_root_array(doc, root),
        extract_priority_key(doc, keys, root),
        _extract_parsed_record_map(body, doc, root),
        _empty_records(),
    )


def extract_records(body: ColumnOrName, keys: Sequence[str] = RECORD_KEYS) -> Column:
    """Extract a response's records, trying the root array, then ``keys``, then the record map.

    Return an empty array for any other valid document, and null if the body is not valid JSON.
    """
    return with_parsed_json(
        body, lambda doc, root: extract_parsed_records(body, doc, keys, root)
    )


def detect_envelope(
    doc: ColumnOrName, keys: Sequence[str] = RECORD_KEYS, root: JsonPath = ()
) -> Column:
    """Return the envelope type: ``root``, the key holding the records, ``unknown`` or ``invalid``."""
    envelope = F.when(as_column(doc).isNull(), INVALID_ENVELOPE).when(
        is_array(doc, root), "root"
    )
    for key in keys:
        envelope = envelope.when(is_array(doc, [*root, key]), key)
    return envelope.when(
        is_object(doc, [*root, RECORD_MAP_KEY]), RECORD_MAP_KEY
    ).otherwise("unknown")

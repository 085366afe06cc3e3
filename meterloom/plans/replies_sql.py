"""DuckDB SQL implementations of the queries over landed API responses."""

from meterloom.plans.shared_sql import (
    FLAT,
    KEYED_ARRAY,
    LANDED_ROWS,
    RECORD_MAP,
    ROOT_ARRAY,
    envelope_type,
    items,
    json_type_name,
    parse_bodies,
    extract_typed,
)

_ALL = parse_bodies("responses")
_ONCE = parse_bodies("(SELECT DISTINCT * FROM responses)")
_METADATA = """
    'ingested_at', 'space_id', 'service_period_start_ms', 'service_period_end_ms', 'entity_index'
"""

_LEAVES = f"""(
    WITH RECURSIVE nodes AS (
        SELECT response_id, ingested_at, entity_index, '' AS path, '' AS keys, item AS value
        FROM {items(_ONCE)} WHERE json_type(item) = 'OBJECT'
        UNION ALL
        SELECT response_id, ingested_at, entity_index,
               path || '/' || replace(replace(key, '~', '~0'), '/', '~1'), keys || '_' || key, child
        FROM (
            SELECT *, unnest(json_keys(value)) AS key, unnest(json_extract(value, '$.*')) AS child
            FROM nodes WHERE json_type(value) = 'OBJECT'
        )
    )
    SELECT *, replace(keys[2:], '.', '_') AS name, {json_type_name("value")} AS word
    FROM nodes WHERE word <> 'object'
)"""


def _value_type(value: str) -> str:
    return f"""CASE WHEN {extract_typed(value, "$", "BIGINT")} IS NOT NULL THEN 'integer'
                    ELSE nullif({json_type_name(value)}, 'null') END"""


def _infer_column_type(types: str) -> str:
    return f"""CASE WHEN {types} = ['integer'] THEN 'bigint'
                    WHEN len({types}) > 0 AND list_has_all(['integer', 'number'], {types})
                    THEN 'double'
                    WHEN {types} IN (['boolean'], ['string']) THEN {types}[1] END"""


_SORTS = f"""
    list_distinct(list({_value_type("value")})) AS sorts,
    list_distinct(flatten(list(
        list_transform(json_extract(value, '$[*]'), lambda element: {_value_type("element")})
    ))) AS element_sorts
"""
_COLUMN_TYPE = f"""coalesce(
    CASE WHEN sorts = ['array'] THEN 'array<' || {_infer_column_type("element_sorts")} || '>'
         ELSE {_infer_column_type("sorts")} END,
    'string'
)"""


def _select_record_ids(records: str) -> str:
    items_sql = items(_ALL, records)
    return f"SELECT response_id, entity_index, {extract_typed('item', '/id', 'BIGINT')} AS id FROM {items_sql}"


EXTRACT_ROOT_ARRAY = _select_record_ids(ROOT_ARRAY)
EXTRACT_PRIORITY_KEY = _select_record_ids(KEYED_ARRAY)
EXTRACT_RECORD_MAP = _select_record_ids(RECORD_MAP)
INDEX_RECORDS = _select_record_ids("records")

EXTRACT_RECORDS = f"""
SELECT response_id, entity_index, envelope, {json_type_name("item")} AS item_type,
       {extract_typed("item", "/id", "BIGINT")} AS id, coalesce(item::VARCHAR, 'null') AS item_json
FROM {items(f"(SELECT *, {envelope_type('doc')} AS envelope FROM {_ONCE})")}
"""

FALLBACK_RAW_ROW = f"SELECT response_id, entity_index, response_json FROM {LANDED_ROWS}"

RESPONSES_TO_ROWS = f"SELECT {FLAT} FROM {LANDED_ROWS}"

RESPONSES_TO_INFERRED_TABLE = f"""
WITH named AS MATERIALIZED (
    SELECT * FROM {_LEAVES} WHERE lower(name) NOT IN ({_METADATA})
), clashing AS (
    SELECT response_id FROM named GROUP BY response_id, lower(name)
    HAVING count(DISTINCT path) > 1 OR min(lower(name)) = 'response_json'
)
SELECT column_name, {_COLUMN_TYPE} AS column_type, filled_rows
FROM (
    SELECT min(name) AS column_name, count(*) FILTER (word <> 'null') AS filled_rows, {_SORTS}
    FROM named ANTI JOIN clashing USING (response_id) GROUP BY lower(name)
)
"""

SINK_RAW_JSON = "SELECT * FROM responses"

RAW_ARCHIVE_REPLAY = f"""
SELECT * EXCLUDE (doc, records),
       CASE WHEN doc IS NULL THEN 0 ELSE greatest(len(records), 1) END AS rebuilt_rows
FROM {parse_bodies("(SELECT *, count(*) AS archived_copies FROM responses GROUP BY ALL)")}
"""

FLATTEN_TO_CELLS = f"""
SELECT response_id, entity_index, path, name AS column_name, word AS value_type,
       CASE WHEN word IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
       {extract_typed("value", "$", "DOUBLE")} AS number_value,
       CASE WHEN word = 'array' THEN json_array_length(value)::BIGINT END AS array_size,
       CASE WHEN word = 'array' THEN value::VARCHAR END AS array_json
FROM {_LEAVES} WHERE name NOT IN ({_METADATA})
"""

INFER_RECORD_SCHEMA = f"""
SELECT path, name AS column_name, {_COLUMN_TYPE} AS column_type, record_count, null_count
FROM (
    SELECT path, name, count(*) AS record_count, count(*) FILTER (word = 'null') AS null_count,
           {_SORTS}
    FROM {_LEAVES} GROUP BY path, name
)
"""

COLUMN_NAME_COLLISIONS = f"""
SELECT response_id, column_name,
       CASE WHEN column_name IN ({_METADATA}, 'response_json') THEN 'reserved'
            ELSE 'duplicate' END AS problem,
       count(DISTINCT path) AS path_count, min(path) AS first_path, max(path) AS last_path
FROM (SELECT *, lower(name) AS column_name FROM {_LEAVES})
GROUP BY ALL HAVING problem = 'reserved' OR path_count > 1
"""

SCHEMA_DRIFT = f"""
WITH daily AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY seen_on) AS n
    FROM (
        SELECT ingested_at::DATE AS seen_on, path,
               coalesce(string_agg(DISTINCT word, ',' ORDER BY word) FILTER (word <> 'null'),
                        'null') AS types
        FROM {_LEAVES} GROUP BY ALL
    )
)
SELECT change_day, path,
       CASE WHEN types_before IS NULL THEN 'added' WHEN types_after IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_type,
       types_before, types_after
FROM (SELECT n + 1 AS n, path, types AS types_before FROM daily)
FULL JOIN (SELECT n, path, types AS types_after FROM daily) USING (n, path)
JOIN (SELECT DISTINCT n, seen_on AS change_day FROM daily WHERE n > 1) USING (n)
WHERE types_before IS DISTINCT FROM types_after
"""

_DECLARED_PATHS = {
    "/id": "bigint",
    "/title": "string",
    "/kind": "string",
    "/usage/amount": "double",
    "/usage/runs": "bigint",
    "/author/team": "string",
    "/error/code": "bigint",
}
_LOST_VALUES = " UNION ALL ".join(
    f"""SELECT ingested_at, response_id, '{path[1:].replace("/", "_")}' AS column_name,
               '{column_type}' AS column_type, json_extract(item, '{path}') AS sent
        FROM loaded WHERE {path[1:].replace("/", "_")} IS NULL"""
    for path, column_type in _DECLARED_PATHS.items()
)

MISTYPED_VALUES = f"""
WITH loaded AS MATERIALIZED (SELECT DISTINCT * FROM {LANDED_ROWS})
SELECT ingested_at[:10]::DATE AS ingest_day, column_name, column_type,
       {json_type_name("sent")} AS found_type, count(*) AS value_count,
       min(response_id) AS first_response_id
FROM ({_LOST_VALUES}) WHERE found_type <> 'null' GROUP BY ALL
"""

ENVELOPE_CENSUS = f"""
SELECT ingested_at::DATE AS ingest_day, {envelope_type("doc")} AS envelope,
       count(*) AS response_count, count(DISTINCT space_id) AS space_count,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count,
       count(*) FILTER (len(records) = 0) AS fallback_count,
       count(*) FILTER (len(records) >= 500) AS full_count
FROM {_ONCE} GROUP BY ALL
"""

"""Shared expressions and subqueries for the DuckDB SQL implementations of the queries.

They share no code with the Spark implementation, so its bugs cannot propagate here.
"""

# Top-level envelope keys that can hold the records array, in priority order.
_RECORD_KEYS = (
    "results entities topEntities items workflowResults workflowUsageResults records"
)

RUN = "ingested_at, space_id, service_period_start_ms, service_period_end_ms"
FIELDS = "id, title, kind, usage_amount, usage_runs, author_team, error_code"
FLAT = f"{RUN}, entity_index, {FIELDS}, response_json"
SPACE_PERIOD = "space_id, service_period_start_ms"
SNAPSHOT = f"{SPACE_PERIOD}, ingested_at"
REQUEST_JSON = """json_object(
    'spaceId', space_id, 'servicePeriodStart', service_period_start_ms,
    'servicePeriodEnd', service_period_end_ms, 'limit', 500, 'sortDirection', 'desc',
    'entityTable', 'workflow'
)::VARCHAR"""


def period_start(ts: str, anchor_day: str = "22") -> str:
    offset = f"to_days({anchor_day} - 1)"
    return f"(date_trunc('month', {ts} - {offset}) + {offset})"


def start_ms(ts: str, anchor_day: str = "22") -> str:
    return f"epoch_ms({period_start(ts, anchor_day)})"


def end_ms(ts: str, anchor_day: str = "22") -> str:
    return f"epoch_ms({period_start(ts, anchor_day)} + INTERVAL 1 MONTH)"


def period_label(start: str, end: str) -> str:
    return (
        f"make_timestamp_ms({start})::DATE || ' → ' || make_timestamp_ms({end})::DATE"
    )


def iso_timestamp(ts: str) -> str:
    return (
        f"(replace(strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00')"
    )


def parse_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 string to a UTC timestamp, or null if it is invalid."""
    ts_regex = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    tz_regex = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
    return rf"""(CASE WHEN regexp_full_match({text}, '{ts_regex}{tz_regex}') AND {text} >= '0001' THEN
        try_cast(regexp_extract({text}, '{ts_regex}') AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
                 THEN ({text}[-6] || '1')::INT * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT)
                 ELSE 0 END)
    END)"""


def normalize_number(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN round({number}, 10) END)"


def json_type_name(value: str) -> str:
    return f"""(CASE coalesce(json_type({value}), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END)"""


def extract_typed(item: str, path: str, sql_type: str) -> str:
    """Build SQL that reads the value at a JSON Pointer as ``sql_type``; null on a type mismatch."""
    json_types = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
    }[sql_type]
    value = f"try_cast(json_extract_string({item}, '{path}') AS {sql_type})"
    value = normalize_number(value) if sql_type == "DOUBLE" else value
    return f"(CASE WHEN json_type({item}, '{path}') IN ({json_types}) THEN {value} END)"


ITEM_FIELDS = f"""
    {extract_typed("item", "/id", "BIGINT")} AS id,
    {extract_typed("item", "/title", "VARCHAR")} AS title,
    {extract_typed("item", "/kind", "VARCHAR")} AS kind,
    {extract_typed("item", "/usage/amount", "DOUBLE")} AS usage_amount,
    {extract_typed("item", "/usage/runs", "BIGINT")} AS usage_runs,
    {extract_typed("item", "/author/team", "VARCHAR")} AS author_team,
    {extract_typed("item", "/error/code", "BIGINT")} AS error_code
"""

ROOT_ARRAY = "CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END"
KEYED_ARRAY = "CASE {} END".format(
    " ".join(
        f"WHEN json_type(doc, '$.{key}') = 'ARRAY' THEN json_extract(doc, '$.{key}[*]')"
        for key in _RECORD_KEYS.split()
    )
)
RECORD_MAP = """CASE WHEN json_type(doc, '$.recordMap') = 'OBJECT' THEN flatten(list_transform(
    json_extract(doc, '$.recordMap.*'),
    lambda bucket: list_concat(json_extract(bucket, '$[*]'), json_extract(bucket, '$.*'))
)) END"""


def envelope_type(doc: str) -> str:
    when_clauses = " ".join(
        f"WHEN json_type({doc}, '$.{key}') = 'ARRAY' THEN '{key}'"
        for key in _RECORD_KEYS.split()
    )
    return f"""(CASE WHEN {doc} IS NULL THEN 'invalid' WHEN json_type({doc}) = 'ARRAY' THEN 'root'
        {when_clauses} WHEN json_type({doc}, '$.recordMap') = 'OBJECT' THEN 'recordMap'
        ELSE 'unknown' END)"""


def parse_bodies(source: str) -> str:
    """Build a subquery adding ``doc`` and ``records`` to ``source``, both null for invalid JSON.

    DuckDB accepts NaN and trailing commas, so they are rejected explicitly. It also accepts
    duplicate keys, which are not rejected here.
    """
    masked_body = r"""regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""(
        SELECT *, CASE WHEN doc IS NOT NULL
                       THEN coalesce({ROOT_ARRAY}, {KEYED_ARRAY}, {RECORD_MAP}, []) END AS records
        FROM (
            SELECT *, CASE WHEN json_valid(body)
                            AND NOT regexp_matches({masked_body}, '(?i)nan|inf|,\s*[\]}}]')
                           THEN body END AS doc
            FROM {source}
        )
    )"""


def items(source: str, records: str = "records") -> str:
    return f"""(
        SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) - 1 AS entity_index,
               unnest(listed) AS item
        FROM (SELECT * EXCLUDE (body, doc, records), {records} AS listed FROM {source})
    )"""


def flat_rows(source: str) -> str:
    """Build SQL that flattens parsed bodies to entity and fallback rows, keeping other columns."""
    return f"""(
        WITH lists AS MATERIALIZED (SELECT * FROM {source})
        SELECT *, {ITEM_FIELDS} FROM {items("lists")}
        UNION ALL BY NAME
        SELECT * EXCLUDE (body, doc, records), -1 AS entity_index, body AS response_json
        FROM lists WHERE len(records) = 0
    )"""


LANDED_ROWS = flat_rows(
    parse_bodies(
        f"(SELECT * REPLACE ({iso_timestamp('ingested_at')} AS ingested_at) FROM responses)"
    )
)

REPLIES = f"""(
    SELECT *, CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'transport_error'
                   WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                   WHEN doc IS NULL THEN 'invalid_json' ELSE 'accepted' END AS outcome
    FROM {parse_bodies("(SELECT DISTINCT * FROM api_replies)")}
)"""

RUNS = f"""(
    SELECT *, {start_ms("instant")} AS service_period_start_ms,
           {end_ms("instant")} AS service_period_end_ms
    FROM (
        SELECT *, CASE WHEN as_of IS NULL THEN started_at ELSE {parse_timestamp("as_of")} END AS instant
        FROM scheduled_runs
    )
)"""

FACTS = f"""(
    SELECT *, {start_ms("ts")} AS service_period_start_ms, {end_ms("ts")} AS service_period_end_ms
    FROM (SELECT DISTINCT * FROM usage_facts)
)"""

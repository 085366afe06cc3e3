"""Column names and schemas shared across the library."""

PERIOD_START = "service_period_start_ms"
PERIOD_END = "service_period_end_ms"
# Stored tables are partitioned by this column, the month in which a period starts.
PERIOD_FOLDER = "stored_period"

# The columns that identify the run that produced a row, and the leading columns of flat tables.
RUN_COLUMNS = ("ingested_at", "space_id", PERIOD_START, PERIOD_END)
METADATA_COLUMNS = (*RUN_COLUMNS, "entity_index")

# A response without records is stored as one row with this index and its raw body in this column.
FALLBACK_INDEX = -1
RAW_COLUMN = "response_json"

SPACE_PERIOD = ("space_id", PERIOD_START)
SNAPSHOT = (*SPACE_PERIOD, "ingested_at")

# The default schema for parsing each entity in a list response.
ENTITY_SCHEMA = """
    id bigint, title string, kind string,
    usage struct<amount: double, runs: bigint>,
    author struct<team: string>,
    error struct<code: bigint>
"""
# The schema of the flat table derived from ENTITY_SCHEMA.
FLAT_SCHEMA = """
    ingested_at string, space_id string, service_period_start_ms bigint,
    service_period_end_ms bigint, entity_index bigint, id bigint, title string, kind string,
    usage_amount double, usage_runs bigint, author_team string, error_code bigint,
    response_json string
"""

# Input table schemas. All timestamps are in UTC.
TABLE_SCHEMAS = {
    "workspaces": """
        space_id string, space_name string, anchor_day int, credit_limit decimal(18,2),
        poll_days int
    """,
    "scheduled_runs": "run_id bigint, space_id string, started_at timestamp_ntz, as_of string",
    "api_replies": """
        run_id bigint, space_id string, finished_at timestamp_ntz, http_status int, body string,
        error_text string
    """,
    "responses": """
        response_id bigint, ingested_at timestamp_ntz, space_id string,
        service_period_start_ms bigint, service_period_end_ms bigint, body string
    """,
    "snapshot_history": """
        ingested_at string, space_id string, service_period_start_ms bigint,
        service_period_end_ms bigint, entity_index bigint, id bigint, title string, kind string,
        usage_amount double, usage_runs bigint, author_team string, error_code bigint,
        tags array<string>, response_json string
    """,
    "csv_exports": "export_id bigint, csv_text string",
    "usage_facts": """
        fact_id bigint, space_id string, entity_table string, entity_id bigint, actor_id bigint,
        ts timestamp_ntz, received_at timestamp_ntz, amount decimal(18,2)
    """,
    "entity_records": """
        entity_id bigint, space_id string, entity_table string, parent_id bigint,
        created_at timestamp_ntz,
        profile struct<
            title: string, enabled: boolean, space_id: string,
            author: struct<handle: string, team: string>,
            metrics: struct<
                success_rate: double, spend: struct<mean: double, recent: array<double>>
            >,
            tags: array<string>
        >
    """,
}

"""DuckDB SQL equivalents of the export queries. CSV parsing queries are validated without SQL."""

from meterloom.plans.shared_sql import FLAT, LANDED_ROWS, SNAPSHOT, normalize_number

SINK_TABLE_APPEND = f"SELECT {FLAT} FROM {LANDED_ROWS}"

SINK_CSV = f"""
SELECT * REPLACE (
    nullif(space_id, '') AS space_id, nullif(title, '') AS title, nullif(kind, '') AS kind,
    nullif(author_team, '') AS author_team
) FROM ({SINK_TABLE_APPEND})
"""

SERIALIZE_JSON = f"""
SELECT {SNAPSHOT}, entity_index,
       to_json(struct_pack(id, title, kind, author_team, tags))::VARCHAR AS entity_json
FROM snapshot_history
"""

NORMALIZE_VALUES = f"""
WITH spends AS (
    SELECT entity_id, generate_subscripts(profile.metrics.spend.recent, 1)::INT - 1 AS spend_no,
           unnest(profile.metrics.spend.recent) AS raw_spend
    FROM entity_records
)
SELECT entity_id, {normalize_number("profile.metrics.success_rate")} AS success_rate,
       {normalize_number("profile.metrics.spend.mean")} AS mean_spend, spend_no, {normalize_number("raw_spend")} AS spend
FROM entity_records LEFT JOIN spends USING (entity_id)
"""

FLATTEN_TYPED_RECORDS = f"""
SELECT '2024-01-25T12:00:00+00:00' AS ingested_at, space_id,
       1705881600000 AS service_period_start_ms, 1708560000000 AS service_period_end_ms,
       row_number() OVER (PARTITION BY space_id ORDER BY entity_id) - 1 AS entity_index, entity_id,
       profile.title AS title, profile.enabled AS enabled, profile.author.handle AS author_handle,
       profile.author.team AS author_team,
       {normalize_number("profile.metrics.success_rate")} AS metrics_success_rate,
       {normalize_number("profile.metrics.spend.mean")} AS metrics_spend_mean,
       list_max(list_transform(profile.metrics.spend.recent, lambda x: {normalize_number("x")})) AS recent_max,
       to_json(profile.tags)::VARCHAR AS tags_json
FROM entity_records
"""

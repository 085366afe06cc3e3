"""DuckDB SQL implementations of the snapshot history queries."""

from meterloom.plans.shared_sql import (
    FACTS,
    FLAT,
    ITEM_FIELDS,
    LANDED_ROWS,
    REQUEST_JSON,
    RUN,
    SNAPSHOT,
    SPACE_PERIOD,
    end_ms,
    items,
    parse_bodies,
    period_start,
    parse_timestamp,
    start_ms,
    extract_typed,
)

_ENTRIES = f"""(
    SELECT * REPLACE (CASE WHEN isfinite(usage_amount) THEN usage_amount END AS usage_amount),
           {parse_timestamp("ingested_at")} AS run_time,
           max(service_period_end_ms) OVER (PARTITION BY {SNAPSHOT}) AS greatest_end_ms
    FROM snapshot_history WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {SNAPSHOT}, id ORDER BY entity_index) = 1
)"""
_IS_NEWEST = f"ingested_at = max(ingested_at) OVER (PARTITION BY {SPACE_PERIOD})"
_NEWEST = f"(SELECT * FROM {_ENTRIES} QUALIFY {_IS_NEWEST})"
_START = "try(make_timestamp_ms(service_period_start_ms))"
_ON_ANCHOR = f"{_START} = {period_start(_START)}"

HISTORY_SCHEMA_EVOLUTION = f"""
SELECT {RUN}, entity_index, id, usage_amount FROM snapshot_history
UNION ALL BY NAME
SELECT {RUN}, entity_index, id, usage_amount,
       coalesce({extract_typed("item", "/model.tier", "VARCHAR")},
                {extract_typed("item", "/model/tier", "VARCHAR")}) AS model_tier,
       {extract_typed("item", "/enabled", "BOOLEAN")} AS enabled,
       {extract_typed("item", "/usage/detail/tokens/in", "BIGINT")} AS usage_detail_tokens_in
FROM {LANDED_ROWS}
"""

HISTORY_COMPACTION = f"""
WITH snapshots AS (
    SELECT {RUN}, service_period_end_ms <= 1706184000000 AS closed, count(*) AS stored,
           count(DISTINCT entity_index) AS different, max(entity_index) >= 0 AS lists
    FROM snapshot_history GROUP BY ALL
), judged AS (
    SELECT *, NOT closed OR 1 = row_number() OVER (
        PARTITION BY {SPACE_PERIOD}, service_period_end_ms ORDER BY lists DESC, ingested_at DESC
    ) AS kept
    FROM snapshots
)
SELECT {SPACE_PERIOD}, service_period_end_ms, closed, count(*) AS snapshots_before,
       sum(stored)::BIGINT AS rows_before, count(*) FILTER (kept) AS snapshots_after,
       (sum(different) FILTER (kept))::BIGINT AS rows_after,
       max(ingested_at) FILTER (kept) AS newest_kept
FROM judged GROUP BY ALL
"""

_LONE_FALLBACKS = parse_bodies(f"""(
    SELECT DISTINCT {RUN}, response_json AS body FROM snapshot_history
    QUALIFY bool_and(entity_index = -1) OVER (PARTITION BY {SNAPSHOT})
)""")
_SEARCHED_FALLBACKS = f"""(
    SELECT *, list_filter(
        ['/items', '/Results', '/data', '/data/results', '/data/entities', '/data/topEntities'],
        lambda path: json_array_length(doc, path) > 0
    )[1] AS found_at
    FROM {_LONE_FALLBACKS}
)"""

FALLBACK_RECOVERY = f"""
SELECT {RUN}, entity_index, {ITEM_FIELDS}, found_at
FROM {items(_SEARCHED_FALLBACKS, "json_extract(json_extract(doc, found_at), '$[*]')")}
"""

PERIOD_LABEL_REPAIR = f"""
WITH runs AS (
    SELECT {RUN}, {parse_timestamp("ingested_at")} AS run_time, count(*) AS row_count
    FROM snapshot_history GROUP BY ALL
), dated AS (
    SELECT *, {start_ms("run_time")} AS right_start_ms, {end_ms("run_time")} AS right_end_ms,
           epoch_ms({period_start("run_time")} - INTERVAL 1 MONTH) AS stale_start_ms
    FROM runs
)
SELECT {RUN},
       CASE WHEN run_time IS NULL THEN 'unreadable_time'
            WHEN service_period_start_ms = stale_start_ms AND service_period_end_ms = right_start_ms
            THEN 'stale_period'
            WHEN service_period_start_ms <> right_start_ms OR service_period_end_ms <> right_end_ms
            THEN 'wrong_bounds' END AS fault,
       right_start_ms, right_end_ms, row_count
FROM dated WHERE fault IS NOT NULL
"""

CURRENT_USAGE_UPSERT = f"""
SELECT {SPACE_PERIOD}, id, ingested_at, entity_index, title, usage_amount, usage_runs,
       CASE WHEN response_id IS NULL THEN 'kept'
            WHEN bool_or(response_id IS NULL) OVER (PARTITION BY {SPACE_PERIOD}, id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM snapshot_history UNION ALL BY NAME SELECT * FROM {LANDED_ROWS})
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY {SPACE_PERIOD}, id
    ORDER BY ingested_at DESC, response_id DESC NULLS LAST, entity_index
)
"""

LATEST_SNAPSHOTS = f"""
SELECT DISTINCT {FLAT} FROM snapshot_history
QUALIFY ingested_at = first_value(ingested_at) OVER (
    PARTITION BY {SPACE_PERIOD} ORDER BY entity_index >= 0 DESC, ingested_at DESC
)
"""

RUN_SUMMARY = f"""
SELECT {RUN}, count(*) AS row_count, count(DISTINCT stored) AS distinct_rows,
       count(*) FILTER (entity_index = -1) AS fallback_rows
FROM snapshot_history stored GROUP BY ALL
"""

SNAPSHOT_AUDIT = f"""
WITH listed AS (
    SELECT *, lag(amount IGNORE NULLS) OVER (PARTITION BY {SNAPSHOT} ORDER BY entity_index) AS above
    FROM (
        SELECT DISTINCT *, CASE WHEN isfinite(usage_amount) THEN usage_amount END AS amount
        FROM snapshot_history WHERE entity_index >= 0
    )
), copies AS (
    SELECT {SNAPSHOT}, count(*) - count(DISTINCT stored) AS extra_copies
    FROM snapshot_history stored GROUP BY ALL
)
SELECT ingested_at, {SPACE_PERIOD}, extra_copies,
       coalesce(max(entity_index) + 1 - count(*), 0) AS missing_indexes,
       count(entity_index) - count(id) AS missing_ids,
       count(id) - count(DISTINCT id) AS repeated_ids,
       count(entity_index) - count(amount) AS missing_amounts,
       count(*) FILTER (amount > above) AS order_breaks
FROM copies LEFT JOIN listed USING ({SNAPSHOT}) GROUP BY ALL
HAVING extra_copies + missing_indexes + missing_ids + repeated_ids + missing_amounts
       + order_breaks > 0
"""

COLLECTION_GAPS = f"""
WITH days AS (
    SELECT DISTINCT space_id, {parse_timestamp("ingested_at")}::DATE AS last_day
    FROM snapshot_history WHERE last_day IS NOT NULL
), followed AS (
    SELECT *, lead(last_day) OVER (PARTITION BY space_id ORDER BY last_day) AS next_day,
           max(last_day) OVER () AS final_day
    FROM days
)
SELECT space_id, last_day, next_day, (coalesce(next_day, final_day) - last_day)::INT AS gap_days,
       poll_days
FROM followed JOIN workspaces USING (space_id) WHERE poll_days >= 1 AND gap_days > poll_days
"""

CLOSING_REQUESTS = f"""
SELECT *, service_period_end_ms
          - coalesce(epoch_us(last_collected_at) // 1000, service_period_start_ms) AS unseen_ms,
       {REQUEST_JSON} AS request_json
FROM (
    SELECT {SPACE_PERIOD}, {end_ms(_START)} AS service_period_end_ms,
           max({parse_timestamp("ingested_at")}) FILTER (entity_index >= 0) AS last_collected_at
    FROM snapshot_history WHERE {_ON_ANCHOR} GROUP BY {SPACE_PERIOD}
)
WHERE service_period_end_ms <= 1706184000000 AND unseen_ms > 0
"""

REPORTED_VS_METERED = f"""
WITH entries AS MATERIALIZED (
    SELECT *, id AS entity_id FROM {_ENTRIES} WHERE run_time IS NOT NULL QUALIFY {_IS_NEWEST}
), sums AS (
    SELECT space_id, report.service_period_start_ms, ingested_at, entity_id,
           sum(amount)::DOUBLE AS metered, count(*) AS facts
    FROM (SELECT DISTINCT {SNAPSHOT}, run_time, greatest_end_ms FROM entries) report
    JOIN {FACTS} USING (space_id)
    WHERE entity_id IS NOT NULL AND entity_table = 'workflow' AND ts < run_time
      AND epoch_us(ts) >= report.service_period_start_ms::HUGEINT * 1000
      AND epoch_us(ts) < greatest_end_ms::HUGEINT * 1000
    GROUP BY ALL
)
SELECT {SPACE_PERIOD}, entity_id, ingested_at,
       CASE WHEN facts IS NULL THEN 'reported_only' WHEN id IS NULL THEN 'metered_only'
            ELSE 'both' END AS presence,
       usage_amount AS reported, metered,
       round(coalesce(usage_amount, 0) - coalesce(metered, 0), 6) AS difference
FROM entries FULL JOIN sums USING ({SNAPSHOT}, entity_id)
"""

USAGE_INCREMENTS = f"""
SELECT {SPACE_PERIOD}, id, ingested_at, usage_amount, lag(ingested_at) OVER w AS previous_at,
       usage_amount - lag(usage_amount, 1, 0) OVER w AS usage_added,
       coalesce(usage_amount < lag(usage_amount) OVER w, false) AS corrected
FROM {_ENTRIES} WHERE usage_amount IS NOT NULL
WINDOW w AS (PARTITION BY {SPACE_PERIOD}, id ORDER BY ingested_at)
"""

TOP_LIST_CHANGES = f"""
WITH entries AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY {SPACE_PERIOD} ORDER BY ingested_at) AS n
    FROM {_ENTRIES}
)
SELECT {SNAPSHOT}, id, previous_at,
       CASE WHEN index_before IS NULL THEN 'entered' WHEN index_after IS NULL THEN 'left'
            ELSE 'moved' END AS change_type,
       index_before, index_after, index_before - index_after AS places_gained
FROM (SELECT {SPACE_PERIOD}, n + 1 AS n, id, entity_index AS index_before FROM entries)
FULL JOIN (SELECT {SPACE_PERIOD}, n, id, entity_index AS index_after FROM entries)
    USING ({SPACE_PERIOD}, n, id)
JOIN (SELECT DISTINCT {SNAPSHOT}, n FROM entries) USING ({SPACE_PERIOD}, n)
JOIN (SELECT DISTINCT {SNAPSHOT} AS previous_at, n + 1 AS n FROM entries) USING ({SPACE_PERIOD}, n)
WHERE index_before IS DISTINCT FROM index_after
"""

ENTITY_ATTRIBUTE_HISTORY = f"""
WITH marked AS (
    SELECT *, [title, kind, author_team] IS DISTINCT FROM lag([title, kind, author_team]) OVER w
              AS is_new
    FROM {_ENTRIES}
    WINDOW w AS (PARTITION BY space_id, id ORDER BY ingested_at, service_period_start_ms)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY space_id, id ORDER BY ingested_at, service_period_start_ms
    ) AS version_no
    FROM marked
)
SELECT space_id, id, version_no, title, kind, author_team, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY space_id, id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY space_id, id, version_no, title, kind, author_team
"""

PERIOD_OVER_PERIOD = f"""
WITH later AS MATERIALIZED (
    SELECT {SPACE_PERIOD}, id, usage_amount, true AS is_later FROM {_NEWEST} WHERE {_ON_ANCHOR}
), earlier AS (
    SELECT space_id, epoch_ms({_START} + INTERVAL 1 MONTH) AS service_period_start_ms, id,
           usage_amount AS previous_amount, true AS is_earlier
    FROM later
)
SELECT {SPACE_PERIOD}, id,
       CASE WHEN is_later AND is_earlier THEN 'both' WHEN is_later THEN 'new' ELSE 'dropped' END
           AS presence,
       usage_amount, previous_amount,
       coalesce(usage_amount, 0) - coalesce(previous_amount, 0) AS usage_change,
       CASE WHEN previous_amount > 0 THEN usage_change / previous_amount END AS change_ratio
FROM (SELECT * FROM later FULL JOIN earlier USING ({SPACE_PERIOD}, id))
WINDOW w AS (PARTITION BY {SPACE_PERIOD})
QUALIFY bool_or(is_later) OVER w AND bool_or(is_earlier) OVER w
"""

DAILY_REPORTED_USAGE = f"""
WITH snapshots AS (
    SELECT {SNAPSHOT}, run_time::DATE AS run_day, count(*) AS entity_count,
           round(coalesce(sum(usage_amount), 0), 6) AS usage_to_date
    FROM {_ENTRIES} WHERE {_ON_ANCHOR} AND run_time IS NOT NULL GROUP BY ALL
), days AS (
    SELECT *, unnest(range({_START}, {_START} + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE
              AS usage_day
    FROM snapshots
)
SELECT {SPACE_PERIOD}, usage_day, ingested_at, entity_count, usage_to_date,
       (usage_day - run_day)::INT AS stale_days
FROM days WHERE run_day <= usage_day
QUALIFY row_number() OVER (PARTITION BY space_id, usage_day ORDER BY ingested_at DESC) = 1
"""

TEAM_CHARGEBACK = f"""
WITH teams AS (
    SELECT {SPACE_PERIOD},
           coalesce(nullif(lower(trim(author_team, ' ')), ''), 'unassigned') AS team,
           count(*) AS entity_count, coalesce(sum(usage_amount), 0) AS used
    FROM {_NEWEST} GROUP BY ALL
)
SELECT space_id, space_name, service_period_start_ms, team, entity_count,
       round(used, 6) AS usage_total,
       CASE WHEN whole > 0 THEN usage_total / whole END AS usage_share
FROM (SELECT *, round(sum(used) OVER (PARTITION BY {SPACE_PERIOD}), 6) AS whole FROM teams)
LEFT JOIN workspaces USING (space_id)
"""

GLOBAL_TOP_ENTITIES = f"""
SELECT service_period_start_ms, row_number() OVER (
           PARTITION BY service_period_start_ms ORDER BY usage_amount DESC NULLS LAST, space_id, id
       ) - 1 AS global_index,
       space_id, space_name, id, title, usage_amount, entity_index
FROM {_NEWEST} LEFT JOIN workspaces USING (space_id) WHERE {_ON_ANCHOR} QUALIFY global_index < 500
"""

ENTITY_USAGE_TREND = f"""
SELECT {SPACE_PERIOD}, id, count(*) AS point_count,
       round(regr_slope(usage_amount, days), 6) AS daily_rate,
       round(regr_intercept(usage_amount, days) + regr_slope(usage_amount, days)
             * (max(service_period_end_ms)::HUGEINT - service_period_start_ms) / 864e5, 6)
           AS projected_usage
FROM (
    SELECT *, (epoch_us(run_time) - service_period_start_ms::HUGEINT * 1000) / 864e8 AS days
    FROM {_ENTRIES} WHERE usage_amount IS NOT NULL AND run_time IS NOT NULL
)
GROUP BY {SPACE_PERIOD}, id HAVING count(DISTINCT run_time::DATE) >= 3
"""

CLOSED_SPACE_PURGE = """
SELECT table_name, space_id, workspaces.space_id IS NULL AS closed,
       rows_before, CASE WHEN closed THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT 'snapshot_history', space_id, count(*) FROM snapshot_history GROUP BY space_id
    UNION ALL SELECT 'responses', space_id, count(*) FROM responses GROUP BY space_id
    UNION ALL SELECT 'usage_facts', space_id, count(*) FROM usage_facts GROUP BY space_id
) sizes(table_name, space_id, rows_before) LEFT JOIN workspaces USING (space_id)
"""

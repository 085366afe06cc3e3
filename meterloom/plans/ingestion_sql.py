"""DuckDB SQL implementations of the ingestion queries."""

from meterloom.plans.shared_sql import (
    FIELDS,
    FLAT,
    REPLIES,
    REQUEST_JSON,
    RUNS,
    SPACE_PERIOD,
    flat_rows,
    iso_timestamp,
    period_label,
)

_ANSWERED_RUNS = f"""(
    SELECT runs.*, http_status, body, error_text, doc, records,
           coalesce(outcome, 'transport_error') AS outcome
    FROM {RUNS} runs LEFT JOIN {REPLIES} replies USING (run_id)
)"""
_REQUESTS = f"(SELECT * FROM {_ANSWERED_RUNS} WHERE instant IS NOT NULL)"
_LABEL = period_label("service_period_start_ms", "service_period_end_ms")

REQUEST_PLAN = f"""
SELECT {SPACE_PERIOD}, service_period_end_ms, count(*) AS run_count, {REQUEST_JSON} AS request_json
FROM {RUNS} WHERE instant IS NOT NULL GROUP BY ALL
"""

RUN_SERVICE_PERIODS = f"""
SELECT run_id, {iso_timestamp("instant")} AS as_of_utc, service_period_start_ms, service_period_end_ms,
       make_timestamp_ms(service_period_start_ms)::DATE AS start_date,
       make_timestamp_ms(service_period_end_ms)::DATE AS end_date, {_LABEL} AS period_label
FROM {RUNS}
"""

SOURCE_HTTP_JSON = f"""
SELECT run_id, started_at AS ingested_at, {SPACE_PERIOD}, service_period_end_ms,
       {REQUEST_JSON} AS request_json, http_status, body, error_text
FROM {_REQUESTS}
"""

ROUTE_FETCH_ERRORS = f"""
SELECT run_id, space_id, http_status, outcome,
       CASE outcome WHEN 'accepted' THEN 'load' ELSE 'quarantine' END AS route
FROM (SELECT run_id FROM api_replies) JOIN {REPLIES} USING (run_id)
"""

FETCH_AND_LAND = f"""
SELECT run_id, space_id, http_status, body, error_text, outcome FROM {_REQUESTS}
"""

_LOADED = f"""(
    SELECT *, {iso_timestamp("started_at")} AS ingested_at FROM {_REQUESTS} WHERE outcome = 'accepted'
)"""

INGEST_JOB = f"SELECT {FLAT} FROM {flat_rows(_LOADED)}"

INGEST_DRY_RUN = f"""
SELECT run_id, {SPACE_PERIOD}, service_period_end_ms, ending AS outcome,
       CASE ending WHEN 'ok' THEN len(records) WHEN 'fallback' THEN 1 ELSE 0 END AS row_count,
       (ending NOT IN ('ok', 'fallback'))::INT AS exit_code
FROM (
    SELECT *, CASE WHEN instant IS NULL THEN 'bad_as_of' WHEN outcome <> 'accepted' THEN outcome
                   WHEN len(records) = 0 THEN 'fallback' ELSE 'ok' END AS ending
    FROM {_ANSWERED_RUNS}
)
"""

INGEST_RESTART = f"""
SELECT run_id, space_id, greatest(len(records), 1) AS table_rows, 1::BIGINT AS archived_replies
FROM {_LOADED}
"""

_NEWEST_REQUESTS = f"""(
    SELECT * REPLACE (CASE WHEN outcome = 'accepted' THEN records ELSE [] END AS records)
    FROM {_REQUESTS}
    QUALIFY row_number() OVER (PARTITION BY space_id ORDER BY started_at DESC, run_id DESC) = 1
)"""

USAGE_REPORT = f"""
SELECT space_id, {_LABEL} AS period_label, entity_index, {FIELDS},
       CASE outcome WHEN 'accepted' THEN NULL WHEN 'http_error' THEN 'HTTP ' || http_status
                    ELSE outcome END AS failure
FROM {flat_rows(_NEWEST_REQUESTS)}
"""

REFETCH_PLAN = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {SPACE_PERIOD} ORDER BY started_at, run_id) AS n
    FROM {_REQUESTS}
)
SELECT {SPACE_PERIOD}, service_period_end_ms, arg_max(run_id, n) AS last_run_id,
       arg_max(outcome, n) AS last_outcome,
       max(n) - coalesce(max(n) FILTER (outcome = 'accepted'), 0) AS failures,
       max(started_at) FILTER (outcome = 'accepted') AS last_success_at
FROM numbered GROUP BY ALL HAVING failures > 0
"""

FETCH_HEALTH_DAILY = f"""
WITH timed AS (
    SELECT started_at::DATE AS run_day, outcome,
           epoch_us(finished_at) - epoch_us(started_at) AS latency
    FROM scheduled_runs LEFT JOIN {REPLIES} USING (run_id)
), days AS (
    SELECT run_day, count(*) AS run_count, count(*) FILTER (outcome IS NULL) AS no_reply,
           count(*) FILTER (outcome = 'transport_error') AS transport_errors,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
           count(*) FILTER (outcome = 'accepted') AS accepted,
           list(latency ORDER BY latency) FILTER (latency >= 0) AS latencies
    FROM timed GROUP BY ALL
)
SELECT * EXCLUDE (latencies), latencies[(len(latencies) + 1) // 2] AS p50_us,
       latencies[(95 * len(latencies) + 99) // 100] AS p95_us
FROM days
"""

FETCH_OUTAGES = f"""
WITH ordered AS (
    SELECT *, row_number() OVER w AS n, lead(finished_at) OVER w AS next_at,
           count(*) FILTER (outcome = 'accepted') OVER w AS successes
    FROM {REPLIES} WINDOW w AS (PARTITION BY space_id ORDER BY finished_at, run_id)
)
SELECT space_id, arg_min(run_id, n) AS first_run_id, min(finished_at) AS first_failed_at,
       max(finished_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (http_status IN (401, 403)) AS auth_failures,
       arg_max_null(next_at, n) AS recovered_at
FROM ordered WHERE outcome <> 'accepted' GROUP BY space_id, successes HAVING failures >= 2
"""

"""DuckDB SQL implementations of the timestamp and billing period queries."""

from meterloom.plans.shared_sql import (
    RUNS,
    SPACE_PERIOD,
    end_ms,
    iso_timestamp,
    period_label,
    parse_timestamp,
    start_ms,
)

TO_UTC = f"SELECT * REPLACE ({parse_timestamp('as_of')} AS as_of) FROM scheduled_runs"

SERVICE_PERIOD_BOUNDS = f"""
SELECT fact_id, ts, {start_ms("ts")} AS service_period_start_ms,
       {end_ms("ts")} AS service_period_end_ms
FROM usage_facts
"""

TO_EPOCH_MS = """
SELECT fact_id, ts::DATE AS usage_day, epoch_ms(ts::DATE) AS day_start_ms FROM usage_facts
"""

PERIOD_DATES = f"""
SELECT response_id, make_timestamp_ms(service_period_start_ms)::DATE AS start_date,
       make_timestamp_ms(service_period_end_ms)::DATE AS end_date,
       {period_label("service_period_start_ms", "service_period_end_ms")} AS period_label
FROM responses
"""

ISO_TIMESTAMP = (
    f"SELECT run_id, {iso_timestamp('finished_at')} AS finished_at FROM api_replies"
)

STAMP_RUN_METADATA = f"""
SELECT run_id, {iso_timestamp("started_at")} AS ingested_at, {SPACE_PERIOD}, service_period_end_ms
FROM {RUNS} WHERE instant IS NOT NULL
"""

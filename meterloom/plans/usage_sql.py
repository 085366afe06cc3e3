"""DuckDB SQL queries over the usage facts."""

from meterloom.plans.shared_sql import FACTS, RUNS, SPACE_PERIOD, end_ms, start_ms

_IS_WORKFLOW = "entity_table = 'workflow' AND entity_id IS NOT NULL"
_IS_CURRENT = "service_period_start_ms = 1705881600000"


def _select_top_entities(direction: str, limit: int) -> str:
    return f"""
    SELECT {SPACE_PERIOD}, service_period_end_ms, entity_table, row_number() OVER (
               PARTITION BY {SPACE_PERIOD}, entity_table
               ORDER BY sum(amount) {direction} NULLS LAST, entity_id
           ) - 1 AS entity_index,
           entity_id, sum(amount)::DOUBLE AS usage_total
    FROM {FACTS} WHERE entity_table IS NOT NULL AND entity_id IS NOT NULL
    GROUP BY {SPACE_PERIOD}, service_period_end_ms, entity_table, entity_id
    QUALIFY entity_index < {limit}
    """


FILTER_SCOPE = "SELECT * FROM usage_facts WHERE entity_table = 'workflow'"

FILTER_PERIOD = (
    "SELECT * FROM usage_facts WHERE ts >= '2024-01-22' AND ts < '2024-02-22'"
)

USAGE_BY_ENTITY = f"""
SELECT {SPACE_PERIOD}, service_period_end_ms, entity_table, entity_id,
       sum(amount)::DOUBLE AS usage_total, count(*) AS fact_count, min(ts) AS first_used_at,
       max(ts) AS last_used_at
FROM {FACTS} GROUP BY ALL
"""

TOP_ENTITIES_BACKFILL = _select_top_entities("DESC", 500)

TOP_ENTITIES = f"SELECT * FROM ({TOP_ENTITIES_BACKFILL}) WHERE {_IS_WORKFLOW}"

TOP_ENTITIES_JOB = f"""
SELECT '2024-01-25T12:00:00+00:00' AS ingested_at, {SPACE_PERIOD}, service_period_end_ms,
       entity_index, entity_table, entity_id, usage_total
FROM ({TOP_ENTITIES}) WHERE {_IS_CURRENT}
"""

LEAST_USED_ENTITIES = f"""
SELECT space_id, entity_table, entity_index, entity_id, usage_total
FROM ({_select_top_entities("ASC", 10)}) WHERE {_IS_CURRENT}
"""

TOP_ENTITIES_AS_OF_RUNS = f"""
WITH lists AS (
    SELECT run_id, entity_id, sum(amount)::DOUBLE AS usage_total, row_number() OVER (
               PARTITION BY run_id ORDER BY sum(amount) DESC NULLS LAST, entity_id
           ) - 1 AS place
    FROM {RUNS} JOIN {FACTS} USING ({SPACE_PERIOD})
    WHERE received_at <= started_at AND {_IS_WORKFLOW}
    GROUP BY run_id, entity_id QUALIFY place < 500
)
SELECT run_id, {SPACE_PERIOD}, coalesce(place, -1) AS entity_index, entity_id, usage_total
FROM {RUNS} LEFT JOIN lists USING (run_id) WHERE instant IS NOT NULL
"""

USAGE_FACTS_LOAD = f"""
SELECT service_period_start_ms, verdict, count(*) AS fact_count,
       count(DISTINCT space_id) AS space_count, sum(amount)::DOUBLE AS usage_total
FROM (
    SELECT *, CASE WHEN space_id NOT IN (SELECT space_id FROM workspaces) THEN 'unknown_space'
                   WHEN entity_id IS NULL OR entity_table IS NULL THEN 'no_entity'
                   WHEN amount IS NULL THEN 'no_amount' ELSE 'loaded' END AS verdict
    FROM {FACTS}
) GROUP BY ALL
"""

USAGE_TOTALS_MERGE = f"""
SELECT {SPACE_PERIOD}, entity_id, sum(amount)::DOUBLE AS usage_total, count(*) AS fact_count,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, 1 + (received_at >= '2024-02-01')::INT + (received_at >= '2024-03-01')::INT AS load_no
    FROM {FACTS} WHERE entity_id IS NOT NULL
) GROUP BY ALL
"""

USAGE_BY_OWN_ANCHOR_DAY = f"""
SELECT space_id, anchor AS anchor_day, {start_ms("ts", "anchor")} AS service_period_start_ms,
       {end_ms("ts", "anchor")} AS service_period_end_ms, count(*) AS fact_count,
       sum(amount)::DOUBLE AS usage_total
FROM (
    SELECT space_id, ts, amount, coalesce(anchor_day, 22) AS anchor
    FROM {FACTS} LEFT JOIN workspaces USING (space_id)
) WHERE anchor BETWEEN 1 AND 28 GROUP BY ALL
"""

USAGE_ROLLUP = f"""
SELECT CASE grouping(service_period_start_ms, space_id, entity_table)
           WHEN 0 THEN 'period_space_table' WHEN 1 THEN 'period_space' WHEN 2 THEN 'period_table'
           WHEN 3 THEN 'period' ELSE 'all' END AS grain,
       service_period_start_ms, space_id, entity_table, count(*) AS fact_count,
       sum(amount)::DOUBLE AS usage_total, count(DISTINCT entity_id) AS entity_count
FROM {FACTS}
GROUP BY GROUPING SETS (
    ({SPACE_PERIOD}, entity_table), ({SPACE_PERIOD}), (service_period_start_ms, entity_table),
    (service_period_start_ms), ()
) HAVING fact_count > 0
"""

CREDIT_BURN_DOWN = f"""
WITH days AS (
    SELECT {SPACE_PERIOD}, service_period_end_ms, ts::DATE AS usage_day,
           coalesce(sum(amount), 0) AS used
    FROM {FACTS} GROUP BY ALL
)
SELECT {SPACE_PERIOD}, usage_day, used::DOUBLE AS day_usage, so_far::DOUBLE AS usage_to_date,
       (credit_limit - so_far)::DOUBLE AS credits_left,
       so_far::DOUBLE * (service_period_end_ms - service_period_start_ms)
           / (epoch_ms(usage_day + 1) - service_period_start_ms) AS projected_usage
FROM (SELECT *, sum(used) OVER (PARTITION BY {SPACE_PERIOD} ORDER BY usage_day) AS so_far FROM days)
LEFT JOIN workspaces USING (space_id)
"""

LATE_USAGE_RESTATEMENT = f"""
SELECT {SPACE_PERIOD}, entity_id,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS usage_at_close,
       coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_usage,
       coalesce(sum(amount), 0)::DOUBLE AS usage_total, count(*) FILTER (is_late) AS late_facts,
       max(received_at) AS last_received_at
FROM (SELECT *, received_at >= make_timestamp_ms(service_period_end_ms) AS is_late FROM {FACTS})
WHERE entity_id IS NOT NULL GROUP BY ALL HAVING late_facts > 0
"""

TOP_LIST_COVERAGE = f"""
WITH totals AS (
    SELECT {SPACE_PERIOD}, entity_id, coalesce(sum(amount), 0) AS used
    FROM {FACTS} WHERE {_IS_WORKFLOW} GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS n, sum(used) OVER w AS so_far,
           sum(used) OVER (PARTITION BY {SPACE_PERIOD}) AS whole
    FROM totals WINDOW w AS (PARTITION BY {SPACE_PERIOD} ORDER BY used DESC, entity_id)
)
SELECT {SPACE_PERIOD}, count(*) AS entity_count, sum(used)::DOUBLE AS usage_total,
       (sum(used) FILTER (n <= 10))::DOUBLE AS top_10_usage,
       (sum(used) FILTER (n <= 500))::DOUBLE AS top_500_usage,
       coalesce(sum(used) FILTER (n > 500), 0)::DOUBLE AS hidden_usage,
       min(n) FILTER (whole > 0 AND so_far >= 0.8 * whole) AS entities_for_80pct
FROM ranked GROUP BY ALL
"""

IDLE_WORKFLOWS = f"""
SELECT entity_id, space_id, profile.title AS title, last_used_at,
       coalesce(used, 0)::DOUBLE AS earlier_usage
FROM entity_records
ANTI JOIN (SELECT entity_id FROM usage_facts WHERE ts >= '2024-02-22' AND ts < '2024-03-22')
    USING (entity_id)
LEFT JOIN (
    SELECT entity_id, max(ts) AS last_used_at, sum(amount) AS used
    FROM {FACTS} WHERE ts < '2024-02-22' GROUP BY ALL
) USING (entity_id)
WHERE entity_table = 'workflow' AND profile.enabled AND coalesce(created_at < '2024-02-22', true)
"""

USAGE_SPIKES = f"""
WITH sums AS MATERIALIZED (
    SELECT space_id, ts::DATE AS usage_day, entity_id, coalesce(sum(amount), 0) AS used
    FROM {FACTS} GROUP BY ALL
), days AS (
    SELECT space_id, usage_day, sum(used) AS used FROM sums GROUP BY ALL
), spikes AS (
    SELECT space_id, today.usage_day, today.used::DOUBLE AS day_usage,
           sum(past.used)::DOUBLE / 14 AS baseline
    FROM days today JOIN days past USING (space_id)
    WHERE today.usage_day - past.usage_day BETWEEN 1 AND 14
    GROUP BY space_id, today.usage_day, today.used
    HAVING count(*) >= 7 AND sum(past.used) > 0 AND 14 * today.used > 5 * sum(past.used)
), leaders AS (
    SELECT space_id, usage_day, entity_id AS top_entity_id, used::DOUBLE AS top_entity_usage
    FROM sums WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY space_id, usage_day ORDER BY used DESC, entity_id) = 1
)
SELECT * FROM spikes LEFT JOIN leaders USING (space_id, usage_day)
"""

USAGE_BY_ROOT_ENTITY = f"""
WITH RECURSIVE trees AS (
    SELECT entity_id, entity_id AS root_id, 0 AS chain_depth FROM entity_records
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT entity_id FROM entity_records)
    UNION ALL
    SELECT child.entity_id, root_id, chain_depth + 1
    FROM trees JOIN entity_records child ON child.parent_id = trees.entity_id
)
SELECT entity_id, root_id, chain_depth, coalesce(used, 0)::DOUBLE AS own_usage,
       CASE WHEN root_id IS NOT NULL
            THEN (sum(coalesce(used, 0)) OVER (PARTITION BY root_id))::DOUBLE END AS root_usage
FROM entity_records LEFT JOIN trees USING (entity_id)
LEFT JOIN (SELECT entity_id, sum(amount) AS used FROM {FACTS} GROUP BY ALL) USING (entity_id)
"""

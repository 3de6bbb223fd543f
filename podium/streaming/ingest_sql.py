"""DuckDB reference SQL for the output of event ingestion."""

from podium.plans.events_sql import METRIC_CTES, UTC_DATE

EVENT_LOG_INGEST = f"""
WITH {METRIC_CTES}
SELECT {UTC_DATE} AS event_date,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN created_at IS NULL THEN 'no_time'
            WHEN event_name IS NULL THEN 'no_name' ELSE coalesce(fault, 'ok') END AS status,
       count(*) AS event_rows, count(DISTINCT event_id) AS event_ids,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM all_metrics
GROUP BY ALL
"""

"""DuckDB reference SQL for the final state of the score streams."""

from podium.plans.events_sql import METRIC_CTES
from podium.plans.leaderboard_sql import SCORE_AGGREGATES

STREAM_SCORES = f"""
WITH {METRIC_CTES}
SELECT user_id, {SCORE_AGGREGATES}, count(*) AS events, max(created_at) AS last_event_at
FROM counted_events
GROUP BY user_id
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {METRIC_CTES}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start, event_name,
       count(*) AS events, count(fault) AS faulty,
       coalesce(sum(purple) FILTER (counted), 0)::DECIMAL(29, 0) AS purple,
       coalesce(sum(legendaries) FILTER (counted), 0)::BIGINT AS legendaries
FROM metrics
WHERE created_at IS NOT NULL
GROUP BY ALL
"""

STREAM_SCORE_MILESTONES = f"""
WITH {METRIC_CTES},
running AS (
    SELECT user_id, event_id, received_at,
           sum(purple) OVER so_far * (1 + 0.10 * (sum(legendaries) OVER so_far)::BIGINT) AS score
    FROM counted_events
    WINDOW so_far AS (PARTITION BY user_id ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT user_id, milestone, event_id, received_at
FROM running JOIN (VALUES (100), (1000), (10000)) AS levels(milestone) ON score >= milestone
QUALIFY row_number() OVER (PARTITION BY user_id, milestone ORDER BY received_at, event_id) = 1
"""

"""DuckDB reference SQL for the output of the deduplication and routing streams."""

from podium.plans.events_sql import IN_WINDOW
from podium.plans.leaderboard_sql import BOARD_CTES, IS_DENIED

STREAM_EVENT_DEDUP = "SELECT DISTINCT * FROM game_events"

STREAM_EVENT_ROUTING = f"""
WITH {BOARD_CTES},
routed AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN 'faulty' WHEN user_id IS NULL THEN 'no_user'
                WHEN user_id NOT IN (SELECT user_id FROM eligible) THEN 'ineligible'
                WHEN {IS_DENIED} THEN 'denied' ELSE 'kept' END AS route
    FROM metrics WHERE {IN_WINDOW}
)
SELECT route, event_name, count(*) AS events, count(DISTINCT user_id) AS players,
       coalesce(sum(purple), 0)::DECIMAL(29, 0) AS purple,
       coalesce(sum(legendaries), 0)::BIGINT AS legendaries
FROM routed
GROUP BY ALL
"""

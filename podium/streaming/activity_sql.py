"""DuckDB SQL for the final burst alerts and sessions."""

from podium.plans.engagement_sql import sessionize_sql
from podium.plans.events_sql import IS_REWARD

STREAM_BURST_ALERTS = f"""
WITH spans AS (
    SELECT user_id, date_trunc('minute', created_at) - to_minutes(unnest(range(5))) AS span_start
    FROM game_events
    WHERE {IS_REWARD} AND user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, span_start, count(*) AS rewards FROM spans GROUP BY ALL HAVING rewards >= 20
"""

STREAM_SESSIONS = f"""
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS event_rows
FROM ({sessionize_sql("game_events")})
GROUP BY user_id, session_no
"""

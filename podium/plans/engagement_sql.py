"""DuckDB SQL for sessions and cohort retention."""

from podium.plans.events_sql import METRIC_CTES, UTC_DATE
from podium.plans.leaderboard_sql import SCORE_CTES


def sessionize_sql(events: str) -> str:
    """Return SQL that adds ``session_no`` to the events with a non-null user id and timestamp."""
    return f"""
    SELECT *, (count(*) FILTER (opens) OVER in_time)::INT AS session_no
    FROM (
        SELECT *, coalesce(
            epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_time > 1800000000, true
        ) AS opens
        FROM {events} WHERE user_id IS NOT NULL AND created_at IS NOT NULL
        WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)
    )
    WINDOW in_time AS (PARTITION BY user_id ORDER BY created_at)"""


PLAY_SESSIONS = f"""
WITH {METRIC_CTES},
once_each AS (SELECT DISTINCT ON (event_id) * FROM all_metrics)
SELECT user_id, session_no, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS events,
       coalesce(sum(purple) FILTER (counted), 0)::DECIMAL(29, 0) AS purple,
       coalesce(sum(legendaries) FILTER (counted), 0)::BIGINT AS legendaries
FROM ({sessionize_sql("once_each")})
GROUP BY user_id, session_no
"""

SIGNUP_COHORT_RETENTION = f"""
WITH {SCORE_CTES},
active_before AS (
    SELECT user_id FROM game_events WHERE user_id IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2025-09-17 16:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-09-23 16:00:00+00'
),
active_after AS (
    SELECT user_id FROM game_events WHERE user_id IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2025-09-29 16:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-10-05 16:00:00+00'
)
SELECT date_trunc('week', {UTC_DATE})::DATE AS signup_week, count(*) AS accounts,
       count(score) AS scored,
       count(score) FILTER (user_id NOT IN (FROM active_before)) AS woken,
       count(score) FILTER (user_id IN (FROM active_after)) AS retained,
       count(score) FILTER (user_id IN (FROM active_after)) / nullif(scored, 0) AS retention
FROM player_accounts LEFT JOIN scores USING (user_id)
GROUP BY signup_week
"""

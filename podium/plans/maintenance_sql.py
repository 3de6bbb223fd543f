"""DuckDB SQL that fully recomputes the expected contents of the incrementally updated tables."""

from podium.plans.events_sql import METRIC_CTES, UTC_DATE
from podium.plans.leaderboard_sql import (
    DENIED_CTE,
    IS_DENIED,
    DISPLAY_NAME,
    SCORE_AGGREGATES,
)
from podium.plans.sites_sql import CELL_CTES

SCORE_TABLE_UPSERT = f"""
WITH {METRIC_CTES}
SELECT user_id, {SCORE_AGGREGATES},
       CASE WHEN max(received_at) >= TIMESTAMPTZ '2025-09-30 00:00:00+00' THEN 4
            WHEN max(received_at) >= TIMESTAMPTZ '2025-09-27 00:00:00+00' THEN 3
            WHEN max(received_at) >= TIMESTAMPTZ '2025-09-25 00:00:00+00' THEN 2
            ELSE 1 END AS last_batch
FROM counted_events
GROUP BY user_id
"""

DAILY_TOTALS_REFRESH = f"""
WITH {METRIC_CTES}
SELECT {UTC_DATE} AS event_date, user_id, count(*) AS events,
       sum(purple)::DECIMAL(29, 0) AS purple, sum(legendaries)::BIGINT AS legendaries,
       CASE WHEN min(received_at) >= TIMESTAMPTZ '2025-09-27 00:00:00+00' THEN 'new'
            WHEN max(received_at) >= TIMESTAMPTZ '2025-09-27 00:00:00+00' THEN 'revised'
            ELSE 'same' END AS change
FROM metrics
WHERE counted
GROUP BY event_date, user_id
"""

ACCOUNT_TABLE_MERGE = """
WITH last_changes AS (
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT user_id, username, created_at, 'unchanged' AS origin
FROM player_accounts ANTI JOIN last_changes USING (user_id)
UNION ALL
SELECT user_id, username, created_at,
       if(user_id IN (SELECT user_id FROM player_accounts), 'updated', 'inserted')
FROM last_changes
WHERE change_kind <> 'delete'
"""

DISPLAY_NAME_HISTORY = f"""
WITH states AS (
    SELECT user_id, changed_at, change_id, if(change_kind = 'delete', NULL, {DISPLAY_NAME}) AS name
    FROM account_changes
    UNION
    SELECT user_id, NULL, NULL, {DISPLAY_NAME} FROM player_accounts
),
turns AS (
    FROM states
    QUALIFY name IS DISTINCT FROM
        lag(name) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT user_id, (count(name) OVER in_time)::INT AS version, name AS username,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY name IS NOT NULL
"""

DENY_LIST_MERGE = f"""
WITH {CELL_CTES}, {DENIED_CTE}
SELECT user_id, {IS_DENIED} AS in_main, count(site_id) AS sites,
       user_id IN (SELECT user_id FROM player_accounts) AS has_account
FROM (FROM site_denied UNION ALL BY NAME FROM denied)
GROUP BY user_id
"""

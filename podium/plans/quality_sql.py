"""DuckDB SQL for the data quality reports."""

from podium.plans.events_sql import METRIC_CTES, UTC_DATE
from podium.plans.leaderboard_sql import (
    DENIED_CTE,
    IS_DENIED,
    SCORE_AGGREGATES,
    trim_sql,
)

DUPLICATE_EVENT_IMPACT = f"""
WITH {METRIC_CTES},
delivered AS (
    SELECT user_id, count(*) AS n, count(DISTINCT event_id) AS ids, {SCORE_AGGREGATES}
    FROM counted_events GROUP BY user_id
),
actions AS (
    SELECT DISTINCT user_id, created_at, event_name, payload, purple, legendaries
    FROM counted_events
),
clean AS (SELECT user_id, count(*) AS n, {SCORE_AGGREGATES} FROM actions GROUP BY user_id)
SELECT user_id, delivered.n - ids AS copies, ids - clean.n AS retries, delivered.score,
       clean.score AS clean_score, delivered.score - clean.score AS inflation
FROM delivered JOIN clean USING (user_id)
WHERE delivered.n > clean.n
"""

MISNAMED_EVENT_LOSSES = f"""
WITH repaired AS (
    SELECT * REPLACE (meant AS event_name), game_events.event_name <> meant AS misnamed
    FROM game_events
    JOIN (VALUES ('ClaimChallengesAction'), ('UnlockChallengeAction'), ('SpendGachaAction'))
        AS names(meant) ON lower(meant) = lower({trim_sql("game_events.event_name")})
), {METRIC_CTES.replace("game_events", "repaired")},
actual AS (SELECT user_id, {SCORE_AGGREGATES} FROM counted_events WHERE NOT misnamed GROUP BY user_id),
due AS (SELECT user_id, count(*) FILTER (misnamed) AS n, {SCORE_AGGREGATES} FROM counted_events GROUP BY 1)
SELECT user_id, n AS misnamed_events, coalesce(actual.score, 0) AS score, due.score AS due_score,
       due.score - coalesce(actual.score, 0) AS loss
FROM due LEFT JOIN actual USING (user_id)
WHERE n > 0
"""

EVENT_LATENESS = f"""
WITH delays AS (
    SELECT {UTC_DATE} AS event_date, epoch_us(received_at) - epoch_us(created_at) AS delay
    FROM game_events WHERE created_at IS NOT NULL
)
SELECT event_date, count(*) AS events, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600000000) AS late,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY event_date
"""

SOURCE_ID_RECONCILIATION = f"""
WITH {DENIED_CTE},
ids AS (
    SELECT user_id, count(event_id) AS event_rows
    FROM (FROM game_events UNION ALL BY NAME FROM denied)
    WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, event_rows, {IS_DENIED} AS denied,
       (SELECT min(account.user_id) FROM player_accounts AS account
        WHERE ltrim(lower(account.user_id), '0') = ltrim(lower(ids.user_id), '0')
       ) AS similar_account
FROM ids ANTI JOIN player_accounts USING (user_id)
"""

PAYLOAD_SHAPE_PROFILE = r"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM game_events),
found AS (
    SELECT row_no, event_name,
           replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type)
                WHEN node.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type
    FROM numbered, json_tree(if(json_valid(payload), payload, NULL)) AS node
    UNION ALL
    SELECT row_no, event_name, '$', if(payload IS NULL, 'missing', 'invalid')
    FROM numbered WHERE payload IS NULL OR NOT json_valid(payload)
)
SELECT event_name, path, json_type, count(*) AS occurrences, count(DISTINCT row_no) AS event_rows
FROM found
GROUP BY ALL
"""

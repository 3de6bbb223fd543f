"""DuckDB reference queries for the jobs that read from databases."""

from podium.plans.events_sql import IN_WINDOW
from podium.plans.leaderboard_sql import (
    BOARD_COLUMNS,
    BOARD_CTES,
    SCORE_AGGREGATES,
    board_sql,
    contenders_sql,
)

LEADERBOARD_FROM_DATABASES = (
    f"WITH {BOARD_CTES} SELECT position, {BOARD_COLUMNS} FROM board"
)

DATABASE_PLUGIN_BOARD = f"""
WITH {BOARD_CTES},
by_arrival AS (
    SELECT user_id, {SCORE_AGGREGATES} FROM metrics
    WHERE counted AND {IN_WINDOW.replace("created_at", "received_at")} GROUP BY user_id
),
payable AS (FROM eligible WHERE user_id IN (SELECT user_id FROM wallet_links WHERE wallet <> '')),
players AS ({contenders_sql("by_arrival", "payable")})
SELECT position, {BOARD_COLUMNS} FROM ({board_sql("players")})
"""

DATABASE_CONTEST_EXTRACT = f"""
WITH {BOARD_CTES},
players AS (SELECT user_id, count(*) AS event_rows FROM metrics WHERE {IN_WINDOW} GROUP BY user_id),
fetched AS (
    FROM player_accounts SEMI JOIN eligible USING (user_id) SEMI JOIN scores USING (user_id)
)
SELECT user_id, event_rows, score, created_at IS NOT NULL AS account_fetched, username,
       created_at AS signed_up_at
FROM players LEFT JOIN scores USING (user_id) LEFT JOIN fetched USING (user_id)
"""

"""DuckDB reference SQL for the final tables published by the streaming leaderboards."""

from podium.plans.leaderboard_sql import (
    IS_ALLOWED_ID,
    BOARD_COLUMNS,
    BOARD_CTES,
    CONTEST_PAYOUTS,
    DISPLAY_NAME,
    SIGNED_UP_BEFORE_CUTOFF,
    board_sql,
    contenders_sql,
)
from podium.plans.maintenance_sql import ACCOUNT_TABLE_MERGE
from podium.plans.sites_sql import SITE_PAYOUT_TABLES

STREAM_PAYOUTS = CONTEST_PAYOUTS

STREAM_SITE_PAYOUTS = SITE_PAYOUT_TABLES

STREAM_BOARD_WITH_ACCOUNT_CHANGES = f"""
WITH {BOARD_CTES},
now_eligible AS (
    SELECT user_id, {DISPLAY_NAME} AS username FROM ({ACCOUNT_TABLE_MERGE})
    WHERE {IS_ALLOWED_ID} AND {SIGNED_UP_BEFORE_CUTOFF}
),
players AS ({contenders_sql("scores", "now_eligible")})
SELECT position, {BOARD_COLUMNS} FROM ({board_sql("players")})
"""

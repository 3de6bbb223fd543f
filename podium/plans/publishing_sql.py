"""DuckDB SQL for the expected output of the publishing jobs."""

from podium.plans.leaderboard_sql import (
    BOARD_COLUMNS,
    BOARD_CTES,
    PAYOUT_CTES,
    SCORE_CTES,
    SCORE_AGGREGATES,
    board_sql,
    contenders_sql,
)
from podium.plans.standings_sql import CONTEST_CTES

RAW_SCORE_EXPORT = f"WITH {SCORE_CTES} FROM scores"

LEADERBOARD_PUBLISH = f"WITH {BOARD_CTES} SELECT {BOARD_COLUMNS} FROM board"

PUBLISHED_FILE_PAYOUTS = f"""
WITH {PAYOUT_CTES}
SELECT 'coins' AS token_column, 'ok' AS schedule_status, rank, {BOARD_COLUMNS}, tokens, usd
FROM payouts
UNION ALL
SELECT 'tokens', 'rejected', rank, {BOARD_COLUMNS}, 0, 0 FROM payouts
"""

FULL_BOARD_ROUND_TRIP = f"WITH {BOARD_CTES} SELECT {BOARD_COLUMNS} FROM kept"

LEADERBOARD_RESTART = f"""
WITH {BOARD_CTES},
early_scores AS (
    SELECT user_id, {SCORE_AGGREGATES} FROM counted_events
    WHERE received_at < TIMESTAMPTZ '2025-09-27 00:00:00+00' GROUP BY user_id
),
early_kept AS ({contenders_sql("early_scores")})
SELECT 'stopped' AS stage, {BOARD_COLUMNS} FROM ({board_sql("early_kept")})
UNION ALL
SELECT 'resumed', {BOARD_COLUMNS} FROM board
"""

CUSTOM_SCORE_BOARD = f"""
WITH {BOARD_CTES},
rescored AS (SELECT * REPLACE ((purple + 50 * legendaries)::DECIMAL(38, 2) AS score) FROM kept)
SELECT position, {BOARD_COLUMNS} FROM ({board_sql("rescored")})
"""

CUSTOM_ELIGIBILITY_BOARD = f"""
WITH {BOARD_CTES},
admitted AS (
    SELECT user_id, coalesce(nullif(username, ''), user_id) AS username FROM player_accounts
    WHERE created_at < TIMESTAMPTZ '2025-09-23 16:00:00+00'
),
players AS ({contenders_sql("scores", "admitted")})
SELECT position, {BOARD_COLUMNS} FROM ({board_sql("players")})
"""

STRICT_CONTEST_RUNS = f"""
WITH {CONTEST_CTES},
faults AS (
    SELECT contest_id, count(*) AS n, min(event_id) AS first_faulty_event
    FROM contest_events WHERE fault IS NOT NULL GROUP BY contest_id
),
raw_counts AS (SELECT contest_id, count(*) AS n FROM contest_scores GROUP BY contest_id),
kept_counts AS (SELECT contest_id, count(*) AS n FROM contest_kept GROUP BY contest_id)
SELECT contest_id,
       CASE WHEN faults.n > 0 OR board_size < 0 THEN 'failed'
            WHEN raw_counts.n > 0 THEN 'published' ELSE 'empty' END AS status,
       coalesce(faults.n, 0) AS faulty_events, first_faulty_event,
       if(status = 'failed', NULL, coalesce(raw_counts.n, 0)) AS raw_rows,
       if(status = 'failed', NULL, least(coalesce(kept_counts.n, 0), board_size)) AS board_rows
FROM contests
LEFT JOIN faults USING (contest_id)
LEFT JOIN raw_counts USING (contest_id)
LEFT JOIN kept_counts USING (contest_id)
"""

"""DuckDB SQL for the standings."""

from podium.plans.events_sql import METRIC_CTES
from podium.plans.leaderboard_sql import (
    BOARD_COLUMNS,
    BOARD_CTES,
    SCORE_ORDER_BY_ID,
    PAYOUT_CTES,
    SCORE_AGGREGATES,
    contenders_sql,
    payouts_sql,
)

CONTEST_CTES = f"""{PAYOUT_CTES},
contest_events AS (
    SELECT * REPLACE (len([r FOR r IN rarities IF r = bonus_rarity]) AS legendaries)
    FROM contests JOIN metrics ON created_at >= starts_at AND created_at < ends_at
),
contest_scores AS (
    SELECT contest_id, signup_before, board_size, last_paid_rank, bonus_rate, user_id,
           (sum(purple) * (1 + bonus_rate * sum(legendaries)::BIGINT))::DECIMAL(38, 2) AS score,
           sum(purple)::DECIMAL(29, 0) AS purple, sum(legendaries)::BIGINT AS legendaries
    FROM contest_events WHERE counted
    GROUP BY contest_id, signup_before, board_size, last_paid_rank, bonus_rate, user_id
),
contest_kept AS ({contenders_sql("contest_scores", "admissible")} WHERE created_at < signup_before),
contest_payouts AS (
    {payouts_sql("contest_kept", "PARTITION BY contest_id", "board_size", "last_paid_rank")}
)"""

MULTI_CONTEST_PAYOUTS = f"""
WITH {CONTEST_CTES} SELECT contest_id, rank, {BOARD_COLUMNS}, tokens, usd FROM contest_payouts
"""

SEASON_STANDINGS = f"""
WITH {CONTEST_CTES}
SELECT user_id,
       (row_number() OVER (ORDER BY sum(tokens) DESC, min(rank), user_id))::INT AS season_rank,
       count(*) AS boards, count(*) FILTER (tokens > 0) AS prizes, min(rank) AS best_rank,
       sum(tokens)::BIGINT AS total_tokens, sum(usd) AS total_usd
FROM contest_payouts
GROUP BY user_id
"""

FULL_STANDINGS = f"""
WITH {BOARD_CTES}
SELECT user_id, row_number() OVER best_first AS position, username, score,
       lag(score) OVER best_first - score AS gap_to_next,
       (rank() OVER (ORDER BY score) - 1) / count(*) OVER () AS share_below
FROM kept
WINDOW best_first AS (ORDER BY {SCORE_ORDER_BY_ID})
"""

SCORE_CONCENTRATION = f"""
WITH {BOARD_CTES},
banded AS (
    SELECT *, ((row_number() OVER (ORDER BY {SCORE_ORDER_BY_ID}) - 1) * 100 // count(*) OVER () + 1) AS band
    FROM kept
)
SELECT band::INT AS band, count(*) AS players, min(score) AS min_score, max(score) AS max_score,
       sum(score) AS total_score, sum(score - purple) AS bonus_score,
       sum(sum(score)) OVER (ORDER BY band) / nullif(sum(sum(score)) OVER (), 0) AS cumulative_share
FROM banded
GROUP BY band
"""

DAILY_STANDINGS = f"""
WITH {PAYOUT_CTES},
day_scores AS (
    SELECT day::INT AS contest_day, user_id, {SCORE_AGGREGATES}
    FROM range(1, 7) AS days(day)
    JOIN counted_events ON created_at < TIMESTAMPTZ '2025-09-23 16:00:00+00' + to_hours(24 * day)
    GROUP BY day, user_id
),
day_kept AS ({contenders_sql("day_scores")}),
day_ranks AS ({payouts_sql("day_kept", "PARTITION BY contest_day")})
SELECT today.contest_day, today.rank, today.user_id, today.score,
       earlier.rank AS previous_rank, earlier.rank - today.rank AS moved_up
FROM day_ranks AS today
LEFT JOIN day_ranks AS earlier
    ON earlier.user_id = today.user_id AND earlier.contest_day = today.contest_day - 1
"""

HOURLY_PRIZE_CUTOFF = f"""
WITH {BOARD_CTES},
hour_ends AS (
    SELECT TIMESTAMPTZ '2025-09-23 16:00:00+00' + to_hours(range) AS hour_end FROM range(1, 145)
),
hour_scores AS (
    SELECT hour_end, user_id, {SCORE_AGGREGATES}
    FROM hour_ends
    JOIN (FROM counted_events SEMI JOIN kept USING (user_id)) ON created_at < hour_end
    GROUP BY hour_end, user_id
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY hour_end ORDER BY score DESC) AS place
    FROM hour_scores
)
SELECT hour_end, count(place) AS players, max(score) AS top_score,
       max(score) FILTER (place = 1000) AS prize_score,
       max(score) FILTER (place = 3000) AS board_score
FROM hour_ends LEFT JOIN places USING (hour_end)
GROUP BY hour_end
"""

SCORE_TIMELINE = f"""
WITH {METRIC_CTES},
running AS (
    SELECT DISTINCT user_id, created_at,
           (sum(purple) OVER so_far)::DECIMAL(29, 0) AS purple,
           (sum(legendaries) OVER so_far)::BIGINT AS legendaries
    FROM counted_events
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT user_id, created_at, (purple * (1 + 0.10 * legendaries))::DECIMAL(38, 2) AS score,
       purple, legendaries,
       score - lag(score, 1, 0) OVER (PARTITION BY user_id ORDER BY created_at) AS gain
FROM running
"""

"""DuckDB SQL for the what-if payout analysis and the tie-break audit."""

from podium.plans.leaderboard_sql import (
    SCORE_ORDER_BY_ID,
    IS_DENIED,
    PAYOUT_CTES,
    SCORE_AGGREGATES,
    contenders_sql,
    payouts_sql,
)

DENY_LIST_IMPACT = f"""
WITH {PAYOUT_CTES},
everyone AS (FROM scores JOIN eligible USING (user_id)),
unlisted AS ({payouts_sql("everyone")})
SELECT user_id, {IS_DENIED} AS denied, payouts.rank, unlisted.rank AS open_rank,
       coalesce(payouts.tokens, 0) AS tokens, coalesce(unlisted.tokens, 0) AS open_tokens,
       coalesce(payouts.tokens, 0) - open_tokens AS tokens_change
FROM payouts FULL JOIN unlisted USING (user_id)
WHERE payouts.rank <= 1000 OR unlisted.rank <= 1000
"""

BONUS_RATE_WHAT_IF = f"""
WITH {PAYOUT_CTES},
rescored AS (
    SELECT * REPLACE ((purple * (1 + bonus_rate * legendaries))::DECIMAL(38, 2) AS score)
    FROM (SELECT *, unnest([0.00, 0.05, 0.10, 0.20, 0.50])::DECIMAL(4, 2) AS bonus_rate FROM kept)
),
other AS ({payouts_sql("rescored", "PARTITION BY bonus_rate")})
SELECT bonus_rate, other.rank, user_id, other.score, other.tokens, payouts.rank AS real_rank,
       other.tokens - coalesce(payouts.tokens, 0) AS tokens_change
FROM other LEFT JOIN payouts USING (user_id)
WHERE other.rank <= 1000
"""


def _winner_changes_sql(variant: str) -> str:
    """Build the trailing CTEs and SELECT that summarize winner changes per ``variant`` column.

    The query must already define the CTEs ``variants`` and ``admitted`` (each variant's players).
    """
    return f"""
other AS (FROM ({payouts_sql("admitted", f"PARTITION BY {variant}")}) WHERE rank <= 1000),
actual AS (
    SELECT *, unnest((SELECT list({variant}) FROM variants)) AS {variant}
    FROM payouts WHERE rank <= 1000
),
compared AS (
    SELECT {variant}, other.rank, actual.rank AS real_rank, other.score,
           greatest(coalesce(other.tokens, 0) - coalesce(actual.tokens, 0), 0) AS gain
    FROM other FULL JOIN actual USING ({variant}, user_id)
)
SELECT {variant},
       (SELECT count(*) FROM admitted WHERE admitted.{variant} = variants.{variant}) AS kept,
       count(rank) FILTER (real_rank IS NULL) AS new_winners,
       count(real_rank) FILTER (rank IS NULL) AS lost_winners,
       coalesce(sum(gain), 0)::BIGINT AS tokens_gained, min(score) AS lowest_winning_score
FROM variants LEFT JOIN compared USING ({variant})
GROUP BY {variant}"""


SIGNUP_CUTOFF_WHAT_IF = f"""
WITH {PAYOUT_CTES},
variants AS (
    SELECT unnest(['2025-09-01', '2025-09-13', '2025-09-14', '2025-09-24'])::DATE AS cutoff
),
admitted AS (
    FROM ({contenders_sql("scores", "admissible")}) JOIN variants ON timezone('UTC', created_at) < cutoff
), {_winner_changes_sql("cutoff")}
"""

GRACE_PERIOD_WHAT_IF = f"""
WITH {PAYOUT_CTES},
variants AS (SELECT unnest([0, 1, 6, 24, 72, 120]) AS grace_hours),
seen_scores AS (
    SELECT grace_hours, user_id, {SCORE_AGGREGATES}
    FROM counted_events
    JOIN variants ON received_at < TIMESTAMPTZ '2025-09-29 16:00:00+00' + to_hours(grace_hours)
    GROUP BY grace_hours, user_id
),
admitted AS ({contenders_sql("seen_scores")}), {_winner_changes_sql("grace_hours")}
"""

TIE_BREAK_AUDIT = f"""
WITH {PAYOUT_CTES},
placed AS (SELECT *, row_number() OVER (ORDER BY {SCORE_ORDER_BY_ID}) AS position FROM kept),
tied AS (
    SELECT *, count(*) OVER tie AS group_size FROM placed
    WINDOW tie AS (PARTITION BY score, purple, legendaries)
    QUALIFY group_size > 1 AND min(position) OVER tie <= 3000
)
SELECT user_id, tied.score, group_size, tied.position, payouts.rank,
       coalesce(payouts.tokens, 0) AS tokens, coalesce(schedule.tokens, 0) AS tokens_by_id
FROM tied
LEFT JOIN payouts USING (user_id)
LEFT JOIN schedule ON schedule.rank = tied.position AND tied.position <= 1000
"""

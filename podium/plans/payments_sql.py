"""DuckDB SQL for winner evidence, wallet transfers and ledger corrections."""

from podium.plans.leaderboard_sql import (
    PAYOUT_CTES,
    SCORE_AGGREGATES,
    contenders_sql,
    payouts_sql,
)

WINNER_EVIDENCE_EXPORT = f"""
WITH {PAYOUT_CTES}
SELECT rank, user_id, count(*) AS events, min(created_at) AS first_at, max(created_at) AS last_at,
       payouts.purple, payouts.legendaries
FROM payouts JOIN counted_events USING (user_id)
WHERE rank <= 1000
GROUP BY ALL
"""

WALLET_TRANSFERS = f"""
WITH {PAYOUT_CTES},
addresses AS (
    SELECT user_id, nullif(wallet, '') AS wallet FROM wallet_links
    WHERE linked_at < TIMESTAMPTZ '2025-09-29 16:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY linked_at DESC, link_id DESC) = 1
)
SELECT wallet, count(*) AS players, min(rank) AS best_rank, sum(tokens)::BIGINT AS tokens,
       sum(usd) AS usd
FROM payouts LEFT JOIN addresses USING (user_id)
WHERE tokens > 0
GROUP BY wallet
"""

PAYOUT_LEDGER_CORRECTIONS = f"""
WITH {PAYOUT_CTES},
early_scores AS (
    SELECT user_id, {SCORE_AGGREGATES} FROM counted_events
    WHERE received_at < TIMESTAMPTZ '2025-09-29 16:00:00+00' GROUP BY user_id
),
early_kept AS ({contenders_sql("early_scores")}),
provisional AS (FROM ({payouts_sql("early_kept")}) WHERE rank <= 1000),
settled AS (FROM payouts WHERE rank <= 1000)
SELECT user_id,
       CASE WHEN provisional.rank IS NULL THEN 'insert' WHEN settled.rank IS NULL THEN 'delete'
            WHEN provisional.rank = settled.rank THEN 'keep' ELSE 'update' END AS action,
       provisional.rank AS old_rank, settled.rank AS new_rank,
       coalesce(provisional.tokens, 0) AS old_tokens, coalesce(settled.tokens, 0) AS new_tokens,
       new_tokens - old_tokens AS tokens_due
FROM provisional FULL JOIN settled USING (user_id)
"""

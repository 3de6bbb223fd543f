"""DuckDB SQL for wallet rings, using recursive CTEs over the wallet links."""

from podium.plans.leaderboard_sql import (
    SCORE_ORDER_BY_ID,
    DENIED_CTE,
    IS_DENIED,
    PAYOUT_CTES,
    payouts_sql,
)

_EDGE_CTE = (
    "edges AS (SELECT DISTINCT user_id, wallet FROM wallet_links WHERE wallet <> '')"
)

_RING_CTES = f"""{_EDGE_CTE},
members(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM edges
    UNION ALL
    SELECT edges.user_id, min(offered)
    FROM (SELECT wallet, min(ring_id) AS offered FROM members JOIN edges USING (user_id) GROUP BY 1)
    JOIN edges USING (wallet)
    JOIN recurring.members AS known ON known.user_id = edges.user_id AND offered < known.ring_id
    GROUP BY edges.user_id
)"""

WALLET_RINGS = f"""
WITH RECURSIVE {DENIED_CTE}, {_RING_CTES},
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_players, count(DISTINCT wallet) AS ring_wallets,
           count(DISTINCT user_id) FILTER ({IS_DENIED}) AS ring_denied
    FROM members JOIN edges USING (user_id) GROUP BY ring_id
)
FROM members JOIN rings USING (ring_id)
"""

DENY_LINK_DISTANCE = f"""
WITH RECURSIVE {DENIED_CTE}, {_EDGE_CTE},
reached(user_id, hops, nearest_denied) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM edges WHERE {IS_DENIED}
    UNION ALL
    SELECT far.user_id, min(hops) + 1, min(nearest_denied)
    FROM reached JOIN edges AS near USING (user_id) JOIN edges AS far USING (wallet)
    WHERE far.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY far.user_id
)
FROM reached
"""

DENY_RISK_SPREAD = f"""
WITH RECURSIVE {DENIED_CTE}, {_EDGE_CTE},
risks(step, user_id, risk) AS (
    SELECT DISTINCT 0, user_id, ({IS_DENIED})::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, user_id, if({IS_DENIED}, 1, 0.85 * avg(value))
    FROM (
        SELECT step, wallet, avg(risk) AS value FROM risks JOIN edges USING (user_id)
        WHERE step < 10 GROUP BY step, wallet
    ) JOIN edges USING (wallet)
    GROUP BY step, user_id
)
SELECT user_id, {IS_DENIED} AS denied, risk FROM risks WHERE step = 10
"""

ONE_PRIZE_PER_RING = f"""
WITH RECURSIVE {PAYOUT_CTES}, {_RING_CTES},
best AS (
    SELECT kept.*, count(*) OVER ring - 1 AS accounts_dropped
    FROM kept LEFT JOIN members USING (user_id)
    WINDOW ring AS (PARTITION BY coalesce(ring_id, user_id))
    QUALIFY row_number() OVER (ring ORDER BY {SCORE_ORDER_BY_ID}) = 1
)
SELECT rank, user_id, username, score, tokens, usd, accounts_dropped FROM ({payouts_sql("best")})
"""

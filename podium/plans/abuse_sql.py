"""DuckDB reference queries for the abuse detection jobs."""

from podium.plans.events_sql import IS_REWARD, METRIC_CTES
from podium.plans.leaderboard_sql import DENIED_CTE, IS_DENIED, IS_NAMED, PAYOUT_CTES

LUCKY_DRAW_OUTLIERS = f"""
WITH {METRIC_CTES}, {DENIED_CTE},
players AS (
    SELECT user_id, sum(items)::BIGINT AS items, sum(legendaries)::BIGINT AS legendaries
    FROM (SELECT DISTINCT ON (event_id) * FROM counted_events) GROUP BY user_id
),
rated AS (SELECT *, sum(legendaries) OVER () / nullif(sum(items) OVER (), 0) AS p FROM players)
SELECT user_id, items, legendaries, items * p AS expected,
       (legendaries - expected) / sqrt(items * p * (1 - p)) AS z, {IS_DENIED} AS denied
FROM rated
WHERE items >= 20 AND p > 0 AND p < 1 AND z >= 4
"""

REWARD_BURSTS = f"""
WITH {DENIED_CTE},
spans AS (
    SELECT user_id, created_at, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(created_at)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS n
    FROM (SELECT DISTINCT * FROM game_events)
    WHERE {IS_REWARD} AND user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, max(n) AS peak, first(created_at ORDER BY n DESC, created_at) AS peak_start,
       count(*) AS rewards, {IS_DENIED} AS denied
FROM spans
GROUP BY user_id
HAVING peak >= 10
"""

REWARD_AMOUNT_OUTLIERS = f"""
WITH {METRIC_CTES},
rewards AS (
    SELECT DISTINCT event_id, user_id, purple,
           json_extract_string(doc, '$.input.challengeId') AS challenge,
           try_cast(challenge AS BIGINT) AS challenge_id
    FROM metrics
    WHERE counted AND purple > 0 AND challenge_id IS NOT NULL
        AND regexp_full_match(challenge, ' *[+-]?[0-9]+ *')
)
SELECT event_id, user_id, challenge_id, purple,
       quantile_disc(purple, 0.5) OVER (PARTITION BY challenge_id) AS usual_purple
FROM rewards
QUALIFY purple > 10 * usual_purple
"""

WINNER_NAME_LOOKALIKES = f"""
WITH {PAYOUT_CTES},
named AS (
    -- DuckDB maps one character to one, so the only letter that expands is spelled out first.
    SELECT user_id, lower(replace(username, chr(304), 'i' || chr(775))) AS name
    FROM player_accounts WHERE {IS_NAMED}
),
winners AS (SELECT rank, user_id, name FROM payouts JOIN named USING (user_id) WHERE rank <= 1000),
-- Two names are one edit apart if they are equal around a hole of one character or none.
holes AS (
    SELECT user_id, name, left(name, i) AS head, substr(name, i + 1 + unnest([0, 1])) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS i FROM named)
),
lookalikes AS (
    SELECT DISTINCT own.user_id, other.user_id AS other_id, own.name = other.name AS same
    FROM (FROM holes SEMI JOIN winners USING (user_id)) AS own
    JOIN holes AS other USING (head, tail)
    WHERE own.user_id <> other.user_id
)
SELECT rank, user_id, count(*) FILTER (same) AS same_name, count(*) FILTER (NOT same) AS one_edit,
       min(other_id) AS first_lookalike
FROM winners LEFT JOIN lookalikes USING (user_id)
GROUP BY rank, user_id
"""

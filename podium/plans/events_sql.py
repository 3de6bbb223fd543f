"""DuckDB SQL for the event log reports, plus CTEs shared with other SQL modules.

DuckDB's JSON parser keeps the first of duplicate keys and tolerates trailing commas, so those two
cases are covered by unit tests instead.
"""

IN_WINDOW = """created_at >= TIMESTAMPTZ '2025-09-23 16:00:00+00'
    AND created_at < TIMESTAMPTZ '2025-09-29 16:00:00+00'"""
IS_REWARD = "event_name IN ('ClaimChallengesAction', 'UnlockChallengeAction')"
UTC_DATE = "timezone('UTC', created_at)::DATE"
CONTEST_DAY = """
    ((epoch_us(created_at) - epoch_us(TIMESTAMP '2025-09-23 16:00')) // 86400000000 + 1)::INT"""

METRIC_CTES = f"""
parsed AS (
    SELECT *, {IS_REWARD} AS is_reward, event_name = 'SpendGachaAction' AS is_draw,
           CASE WHEN (is_reward OR is_draw) AND json_valid(payload) THEN payload END AS doc
    FROM game_events
),
texts AS (
    SELECT *,
           CASE WHEN is_reward THEN [
               nullif(json_extract_string(doc, '$.output.purpleStones.amount'), ''),
               nullif(json_extract_string(doc, '$.output.rewards.purpleStones.amount'), '')
           ] ELSE [] END AS amounts,
           CASE WHEN is_draw AND json_type(doc, '$.output') = 'ARRAY'
                THEN [json_extract_string(e, '$.rarity') FOR e IN json_extract(doc, '$.output[*]')]
                ELSE [] END AS drawn
    FROM parsed
),
judged AS (
    SELECT *,
           CASE WHEN (is_reward OR is_draw) AND payload IS NOT NULL AND doc IS NULL THEN 'bad_json'
                WHEN len([a FOR a IN amounts IF a IS NOT NULL AND (try_cast(a AS BIGINT) IS NULL
                          OR NOT regexp_full_match(a, ' *[+-]?[0-9]+ *'))]) > 0 THEN 'bad_amount'
                WHEN len([r FOR r IN drawn IF r IS NOT NULL AND (try_cast(r AS INT) IS NULL
                          OR NOT regexp_full_match(r, ' *[+-]?[0-9]+ *'))]) > 0 THEN 'bad_rarity'
           END AS fault
    FROM texts
),
all_metrics AS (
    SELECT * EXCLUDE (amounts, drawn),
           if(fault IS NULL, coalesce(try_cast(amounts[1] AS HUGEINT), 0), NULL) AS direct,
           if(fault IS NULL, coalesce(try_cast(amounts[2] AS HUGEINT), 0), NULL) AS nested,
           if(fault IS NULL, [try_cast(r AS INT) FOR r IN drawn], NULL) AS rarities,
           (direct + nested)::DECIMAL(29, 0) AS purple,
           len(rarities) AS items,
           len([r FOR r IN rarities IF r = 2]) AS legendaries,
           fault IS NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
               AND coalesce(is_reward OR items > 0, false) AS counted
    FROM judged
),
metrics AS (FROM all_metrics WHERE is_reward OR is_draw),
counted_events AS (FROM metrics WHERE counted AND {IN_WINDOW})"""

_ITEM_CTES = f"""{METRIC_CTES},
drawn_items AS (
    SELECT event_id, user_id,
           if(json_type(doc, '$.input.banner') = 'VARCHAR',
              json_extract_string(doc, '$.input.banner'), NULL) AS banner,
           generate_subscripts(rarities, 1)::INT AS item_no, unnest(rarities) AS rarity
    FROM metrics
)"""

EVENT_METRICS = f"""
WITH {METRIC_CTES}
SELECT event_id, user_id, created_at, event_name, purple, items, legendaries, fault, counted
FROM metrics
"""

DRAW_ITEMS = f"WITH {_ITEM_CTES} FROM drawn_items"

REWARD_DRAW_MERGE = f"""
WITH {METRIC_CTES}
SELECT user_id,
       CASE WHEN bool_and(is_reward) THEN 'rewards' WHEN bool_and(is_draw) THEN 'draws'
            ELSE 'both' END AS sides,
       (sum(purple) FILTER (is_reward))::DECIMAL(29, 0) AS purple,
       (sum(legendaries) FILTER (is_draw))::BIGINT AS legendaries
FROM metrics
WHERE fault IS NULL AND (is_reward OR items > 0) AND {IN_WINDOW}
GROUP BY user_id, user_id IS NULL AND is_reward
"""

REWARD_SOURCE_ROLLUP = f"""
WITH {METRIC_CTES},
sourced AS (
    SELECT {CONTEST_DAY} AS contest_day, event_name, user_id,
           unnest(['direct', 'nested']) AS source, unnest([direct, nested]) AS amount
    FROM counted_events
)
SELECT contest_day, event_name, source, count(*) AS amounts, count(DISTINCT user_id) AS players,
       sum(amount)::DECIMAL(29, 0) AS purple
FROM sourced
WHERE amount <> 0
GROUP BY ROLLUP (contest_day, event_name, source)
HAVING count(*) > 0
"""

DRAW_RARITY_RATES = f"""
WITH {_ITEM_CTES}
SELECT banner, rarity, count(*) AS items, count(DISTINCT event_id) AS draws,
       count(DISTINCT user_id) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY banner) AS share
FROM drawn_items
GROUP BY banner, rarity
"""

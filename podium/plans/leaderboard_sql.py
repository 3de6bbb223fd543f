"""DuckDB SQL for the leaderboard, plus CTEs and helpers shared with other SQL modules."""

from podium.plans.events_sql import METRIC_CTES

WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
SCORE_ORDER_BY_ID = "score DESC, purple DESC, legendaries DESC, user_id"
SCORE_ORDER_BY_NAME = (
    "score DESC, purple DESC, legendaries DESC, icu_sort_key(username, 'en')"
)
BOARD_COLUMNS = "username, score, purple, legendaries, user_id"
IS_NAMED = "coalesce(username, '') NOT IN ('', 'Secret Dino')"
DISPLAY_NAME = f"if({IS_NAMED}, username, user_id)"
IS_ALLOWED_ID = "NOT regexp_matches(user_id, '^[lL][iI][nN][eE]')"
SIGNED_UP_BEFORE_CUTOFF = "created_at < TIMESTAMPTZ '2025-09-13 00:00:00+00'"
SCORE_AGGREGATES = """(sum(purple) * (1 + 0.10 * sum(legendaries)::BIGINT))::DECIMAL(38, 2) AS score,
    sum(purple)::DECIMAL(29, 0) AS purple, sum(legendaries)::BIGINT AS legendaries"""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from a string expression."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a decimal, defaulting to 0 if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DECIMAL(38, 6)), NULL)"
    return f"coalesce({value}, 0)"


def clean_number_sql(expr: str) -> str:
    """Like `number`, but strip commas and whitespace first."""
    return number(f"regexp_replace({expr}, '[,{WHITESPACE_CHARS}]', '', 'g')")


def prize_schedule_sql(prize_lines: str, key_cols: str = "") -> str:
    """Return SQL that cleans raw prize lines. A non-empty ``key_cols`` must end in a comma."""
    return f"""
    SELECT {key_cols} place::INT AS rank,
           coalesce(try_cast(round({clean_number_sql("tokens_text")}) AS BIGINT), 0) AS tokens,
           coalesce(try_cast(round({clean_number_sql("usd_text")}, 2) AS DECIMAL(18, 2)), 0) AS usd,
           line_no
    FROM (SELECT *, {clean_number_sql("rank_text")} AS place FROM {prize_lines})
    WHERE place BETWEEN 1 AND 2147483647 AND place = floor(place)
    QUALIFY row_number() OVER (PARTITION BY {key_cols} place ORDER BY line_no DESC) = 1"""


def contenders_sql(scores: str, eligible: str = "eligible") -> str:
    """Return SQL that filters a relation of scores to players who are eligible and not denied."""
    return f"FROM {scores} JOIN {eligible} USING (user_id) ANTI JOIN denied USING (user_id)"


def board_sql(players: str, partition_clause: str = "", size: str = "3000") -> str:
    """Return SQL for the top ``size`` players. ``partition_clause`` is a PARTITION BY clause."""
    return f"""
    SELECT *, (row_number() OVER ({partition_clause} ORDER BY {SCORE_ORDER_BY_ID}))::INT AS position
    FROM {players} QUALIFY position <= {size}"""


def payouts_sql(
    players: str,
    partition_clause: str = "",
    size: str = "3000",
    last_paid_rank: str = "1000",
) -> str:
    """Like `board_sql`, but add each player's rank and prize."""
    return f"""
    SELECT ranked.*, coalesce(tokens, 0) AS tokens, coalesce(usd, 0) AS usd
    FROM (
        SELECT *, (row_number() OVER ({partition_clause} ORDER BY {SCORE_ORDER_BY_NAME}, user_id))::INT AS rank
        FROM ({board_sql(players, partition_clause, size)})
    ) AS ranked
    LEFT JOIN schedule ON schedule.rank = ranked.rank AND ranked.rank <= {last_paid_rank}"""


DENIED_CTE = f"""
denied AS (SELECT DISTINCT {trim_sql("userid")} AS user_id FROM deny_list WHERE user_id <> '')"""
IS_DENIED = "user_id IN (FROM denied)"

SCORE_CTES = f"""{METRIC_CTES},
scores AS (SELECT user_id, {SCORE_AGGREGATES} FROM counted_events GROUP BY user_id)"""

BOARD_CTES = f"""{SCORE_CTES}, {DENIED_CTE},
admissible AS (
    SELECT user_id, {DISPLAY_NAME} AS username, created_at FROM player_accounts WHERE {IS_ALLOWED_ID}
),
eligible AS (SELECT user_id, username FROM admissible WHERE {SIGNED_UP_BEFORE_CUTOFF}),
kept AS ({contenders_sql("scores")}),
board AS ({board_sql("kept")})"""

PAYOUT_CTES = f"""{BOARD_CTES},
schedule AS ({prize_schedule_sql("prize_schedule")}),
payouts AS ({payouts_sql("kept")})"""

CONTEST_PAYOUTS = (
    f"WITH {PAYOUT_CTES} SELECT rank, {BOARD_COLUMNS}, tokens, usd FROM payouts"
)

ELIGIBLE_PLAYER_LOOKUP = f"""
WITH {BOARD_CTES}
SELECT user_id, username, ord
FROM (SELECT user_id, (row_number() OVER (ORDER BY {SCORE_ORDER_BY_ID}))::INT AS ord FROM scores)
JOIN eligible USING (user_id)
"""

EXCLUSION_FUNNEL = f"""
WITH {BOARD_CTES}
SELECT count(*) AS scored,
       count(username) AS eligible,
       count(*) - count(username) AS ineligible,
       count(username) FILTER ({IS_DENIED}) AS denied,
       (SELECT count(*) FROM kept) AS kept,
       (SELECT count(*) FROM denied) AS deny_ids,
       (SELECT count(*) FROM board) AS qualifying
FROM scores LEFT JOIN eligible USING (user_id)
"""

ACCOUNT_ELIGIBILITY = f"""
WITH {DENIED_CTE}
SELECT user_id, {DISPLAY_NAME} AS username, NOT ({IS_NAMED}) AS shown_by_id,
       CASE WHEN created_at IS NULL THEN 'no_signup_time'
            WHEN NOT ({SIGNED_UP_BEFORE_CUTOFF}) THEN 'late_signup'
            WHEN NOT ({IS_ALLOWED_ID}) THEN 'excluded_prefix'
            WHEN {IS_DENIED} THEN 'denied'
            ELSE 'ok' END AS status
FROM player_accounts
"""

PRIZE_SCHEDULE_CLEAN = prize_schedule_sql("prize_schedule")

PRIZE_POOL_TOTALS = f"""
SELECT count(*) AS ranks, 1000 - count(*) AS missing_ranks,
       coalesce(sum(tokens), 0)::BIGINT AS total_tokens, coalesce(sum(usd), 0) AS total_usd,
       count(*) FILTER (usd <> tokens * 0.031) AS off_rate,
       total_tokens - 500000 AS tokens_gap, total_usd - 15500 AS usd_gap
FROM ({PRIZE_SCHEDULE_CLEAN})
WHERE rank <= 1000
"""

"""DuckDB SQL for the public page's data."""

from podium.plans.leaderboard_sql import PAYOUT_CTES

AS_OF = "TIMESTAMPTZ '2025-10-06 00:00:00+00'"


def age_label_sql(timestamp: str) -> str:
    """Build SQL that formats a timestamp expression as a relative time, such as ``5 min ago``."""
    seconds = f"greatest((epoch_us({AS_OF}) - epoch_us({timestamp})) // 1000000, 0)"
    return f"""
    CASE WHEN {timestamp} IS NULL THEN NULL
         WHEN {seconds} < 60 THEN {seconds} || ' sec ago'
         WHEN {seconds} < 3600 THEN {seconds} // 60 || ' min ago'
         WHEN {seconds} < 86400 THEN {seconds} // 3600 || ' h ago'
         WHEN {seconds} < 30 * 86400 THEN {seconds} // 86400 || ' d ago'
         WHEN {seconds} < 360 * 86400 THEN {seconds} // (30 * 86400) || ' mo ago'
         ELSE {seconds} // (360 * 86400) || ' y ago' END"""


def _format_number_sql(number: str) -> str:
    digits = f"abs({number})::DECIMAL(38, 2)::VARCHAR"
    reversed_int = f"reverse(split_part({digits}, '.', 1))"
    grouped = (
        rf"ltrim(reverse(regexp_replace({reversed_int}, '(\d\d\d)', '\1,', 'g')), ',')"
    )
    return f"if({number} < 0, '-', '') || {grouped} || rtrim(right({digits}, 3), '.0')"


def _upper_sql(text: str) -> str:
    # DuckDB's case mapping is one-to-one, so first replace characters that expand when uppercased.
    return f"upper(replace(replace({text}, 'ß', 'ss'), 'ﬁ', 'fi'))"


DISPLAY_REPORT = f"""
WITH {PAYOUT_CTES}
SELECT rank,
       username.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           .replace('"', '&quot;').replace('''', '&#39;') AS name_html,
       {_format_number_sql("score")} AS score_text,
       {_format_number_sql("purple")} AS purple_text,
       {_format_number_sql("legendaries")} AS legendaries_text,
       {_format_number_sql("tokens")} AS tokens_text,
       '$' || {_format_number_sql("usd")} AS usd_text
FROM payouts
"""

PLAYER_SEARCH = f"""
WITH {PAYOUT_CTES},
needles AS (SELECT search_id, {_upper_sql("coalesce(search_text, '')")} AS needle FROM board_searches),
haystacks AS (SELECT *, {_upper_sql("username")} AS haystack FROM payouts)
SELECT search_id, count(rank) AS matches, min(rank) AS best_rank,
       arg_min(user_id, rank) AS user_id, arg_min(tokens, rank) AS tokens
FROM needles LEFT JOIN haystacks ON contains(haystack, needle)
GROUP BY search_id
"""

LAST_SEEN_LABELS = f"""
WITH seen AS (
    SELECT user_id, coalesce(max(event.created_at), max(account.created_at)) AS last_seen_at
    FROM player_accounts AS account LEFT JOIN game_events AS event USING (user_id)
    GROUP BY user_id
)
SELECT *, {age_label_sql("last_seen_at")} AS label FROM seen
"""

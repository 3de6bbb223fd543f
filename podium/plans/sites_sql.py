"""DuckDB SQL for the site files, parsed character by character while tracking quote state."""

from podium.plans.leaderboard_sql import (
    BOARD_COLUMNS,
    SCORE_ORDER_BY_NAME,
    WHITESPACE_CHARS,
    clean_number_sql,
    number,
    prize_schedule_sql,
    trim_sql,
)
from podium.plans.page_sql import AS_OF, age_label_sql

_PADDING = rf"[{WHITESPACE_CHARS}\x{{feff}}]+"

CELL_CTES = f"""
file_texts AS (
    SELECT file_id, site_id, file_kind,
           if(file_kind = 'deny', ltrim(content, chr(65279)),
              regexp_replace(replace(content, chr(13), ''), '^{_PADDING}|{_PADDING}$', '', 'g')
           ) AS body
    FROM site_files
    WHERE file_kind IN ('board', 'probe', 'prizes', 'deny') AND body <> ''
),
letters AS (
    SELECT file_id, file_kind, unnest(all_letters) AS c, generate_subscripts(all_letters, 1) AS i
    FROM (SELECT *, regexp_extract_all(chr(10) || body, '(?s).') AS all_letters FROM file_texts)
),
quoting AS (
    SELECT *, count(*) FILTER (c = '"') OVER so_far % 2 = 1 AS quoted,
           lag(c) OVER so_far AS previous
    FROM letters WINDOW so_far AS (PARTITION BY file_id ORDER BY i)
),
in_records AS (
    SELECT *, c = chr(10) AND NOT quoted AS opens_record,
           sum(opens_record::INT) OVER (PARTITION BY file_id ORDER BY i) - 1 AS record_no
    FROM quoting
),
marks AS (
    SELECT file_id, count(*) FILTER (c = ',') AS commas, count(*) FILTER (c = chr(9)) AS tabs,
           count(*) FILTER (c = ';') AS semicolons,
           CASE WHEN file_kind = 'deny' OR commas >= greatest(tabs, semicolons) THEN ','
                WHEN tabs >= semicolons THEN chr(9) ELSE ';' END AS mark
    FROM in_records WHERE record_no = 0 AND NOT quoted GROUP BY file_id, file_kind
),
in_cells AS (
    SELECT *, opens_record OR (c = mark AND NOT quoted) AS opens_cell,
           sum(opens_cell::INT) OVER (PARTITION BY file_id, record_no ORDER BY i) AS cell_no
    FROM in_records JOIN marks USING (file_id)
),
cells AS (
    SELECT file_id, file_kind, record_no::INT AS record_no, cell_no::INT AS cell_no, mark,
           string_agg(if(opens_cell OR (c = '"' AND NOT (quoted AND previous = '"')), '', c), ''
                      ORDER BY i) AS cell
    FROM in_cells GROUP BY ALL
),
headers AS (
    SELECT file_id, lower({trim_sql("cell")}) AS header, min(cell_no) AS first_no,
           max(cell_no) AS cell_no
    FROM cells WHERE record_no = 0 GROUP BY ALL
),
records AS (
    SELECT file_id, site_id, cells.file_kind, record_no, count(*) AS width,
           max(cell) FILTER (header = 'username') AS username,
           max(cell) FILTER (header = 'score') AS score,
           max(cell) FILTER (header = 'purple') AS purple,
           max(cell) FILTER (header = 'legendaries') AS legendaries,
           max(cell) FILTER (header = 'userid') AS user_id,
           max(cell) FILTER (header = 'rank') AS rank_text,
           max(cell) FILTER (header = 'tokens') AS tokens_text,
           max(cell) FILTER (header = 'usd') AS usd_text
    FROM cells JOIN file_texts USING (file_id) LEFT JOIN headers USING (file_id, cell_no)
    WHERE record_no > 0 GROUP BY ALL
),
site_boards AS (
    SELECT site_id, record_no, coalesce(username, '') AS username,
           {clean_number_sql("score")} AS score, {clean_number_sql("purple")} AS purple,
           {clean_number_sql("legendaries")} AS legendaries, user_id
    FROM records WHERE file_kind = 'board'
),
prize_lines AS (
    SELECT *, record_no AS line_no FROM records
    WHERE file_kind = 'prizes' AND file_id IN (
        SELECT file_id FROM headers WHERE header IN ('rank', 'tokens', 'usd')
        GROUP BY file_id HAVING count(*) = 3
    )
),
site_prizes AS ({prize_schedule_sql("prize_lines", "site_id,")}),
id_columns AS (
    SELECT file_id,
           coalesce(min(first_no) FILTER (header IN ('userid', 'user_id', 'user id')), 1) AS cell_no
    FROM headers GROUP BY file_id
),
site_denied AS (
    SELECT DISTINCT site_id, {trim_sql("cell")} AS user_id
    FROM cells JOIN id_columns USING (file_id, cell_no) JOIN file_texts USING (file_id, file_kind)
    WHERE file_kind = 'deny' AND record_no > 0 AND user_id <> ''
),
site_ranks AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY {SCORE_ORDER_BY_NAME}, record_no))::INT AS rank
    FROM site_boards QUALIFY rank <= 3000
),
site_payouts AS (
    SELECT site_id, rank, {BOARD_COLUMNS}, coalesce(tokens, 0) AS tokens, coalesce(usd, 0) AS usd
    FROM site_ranks LEFT JOIN (FROM site_prizes WHERE rank <= 1000) USING (site_id, rank)
)"""

READ_DELIMITED_FILES = f"""
WITH {CELL_CTES}
SELECT file_id, record_no, cell_no,
       CASE mark WHEN ',' THEN 'comma' WHEN ';' THEN 'semicolon' ELSE 'tab' END AS separator, cell
FROM cells
WHERE file_kind <> 'deny'
"""

READ_BOARD_FILES = f"WITH {CELL_CTES} FROM site_boards"

READ_PRIZE_FILES = (
    f"WITH {CELL_CTES} SELECT site_id, rank, tokens, usd FROM site_prizes"
)

READ_DENY_FILES = f"WITH {CELL_CTES} FROM site_denied"

SITE_PAYOUT_TABLES = f"WITH {CELL_CTES} FROM site_payouts"

UNUSABLE_SITE_BOARDS = f"""
WITH {CELL_CTES}
SELECT site_id, if(bool_or(file_kind = 'board'), 'empty', 'missing') AS board
FROM site_files ANTI JOIN (FROM file_texts WHERE file_kind = 'board') USING (site_id)
GROUP BY site_id
"""

SITE_SUMMARY = f"""
WITH {CELL_CTES},
paid AS (
    SELECT site_id, count(*) AS players, count(*) FILTER (tokens > 0) AS winners,
           sum(tokens) AS tokens, sum(usd) AS usd
    FROM site_payouts GROUP BY site_id
),
pool AS (
    SELECT site_id, sum(tokens) AS tokens, sum(usd) AS usd
    FROM site_prizes WHERE rank <= 1000 GROUP BY site_id
)
SELECT site_id,
       if(site_id IN (SELECT site_id FROM file_texts WHERE file_kind = 'board'),
          coalesce(players, 0), NULL) AS qualifying,
       coalesce(winners, 0) AS paid_players,
       coalesce(paid.tokens, 0)::BIGINT AS paid_tokens, coalesce(paid.usd, 0) AS paid_usd,
       coalesce(pool.tokens, 0)::BIGINT AS pool_tokens, coalesce(pool.usd, 0) AS pool_usd
FROM (SELECT DISTINCT site_id FROM site_files)
LEFT JOIN paid USING (site_id)
LEFT JOIN pool USING (site_id)
"""

SITE_FRESHNESS = f"""
WITH candidates AS (
    SELECT site_id, modified_at AS updated_at, file_kind AS source FROM site_files
    WHERE file_kind IN ('probe', 'board') AND modified_at IS NOT NULL
    UNION
    SELECT site_id, {AS_OF}, 'clock' FROM site_files
)
SELECT *, {age_label_sql("updated_at")} AS label
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY site_id ORDER BY list_position(['probe', 'board', 'clock'], source)
) = 1
"""

FILE_HEADER_CHECK = f"""
WITH {CELL_CTES},
found AS (SELECT file_id, list(header) AS names, max(cell_no) AS width FROM headers GROUP BY ALL),
counts AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (records.width <> found.width) AS uneven
    FROM records JOIN found USING (file_id) GROUP BY file_id
),
checked AS (
    SELECT *,
           if(file_kind = 'board', ['username', 'score', 'purple', 'legendaries', 'userid'],
              ['rank', 'tokens', 'usd']) AS expected,
           [name FOR name IN expected IF NOT list_contains(coalesce(names, []), name)] AS lacking
    FROM site_files LEFT JOIN found USING (file_id) LEFT JOIN counts USING (file_id)
    WHERE file_kind IN ('board', 'prizes')
)
SELECT file_id,
       CASE WHEN width IS NULL THEN 'empty' WHEN len(lacking) = 0 THEN 'ok'
            WHEN file_kind = 'board' THEN 'defaulted' ELSE 'rejected' END AS status,
       coalesce(array_to_string(lacking, ','), '') AS missing,
       coalesce(width - len(expected) + len(lacking), 0)::INT AS extra_columns,
       coalesce(total, 0) AS records, coalesce(uneven, 0) AS ragged
FROM checked
"""

METRIC_CELL_COERCION = f"""
WITH {CELL_CTES},
metric_cells AS (
    SELECT site_id, record_no, unnest(['score', 'purple', 'legendaries']) AS metric,
           unnest([score, purple, legendaries]) AS cell
    FROM records WHERE file_kind = 'board'
)
SELECT *, {clean_number_sql("cell")} AS page_value, {number(trim_sql("cell"))} AS job_value,
       page_value <> job_value AS differs
FROM metric_cells
"""

BOARD_FILE_AUDIT = f"""
WITH {CELL_CTES},
with_id AS (FROM site_boards WHERE user_id <> '')
SELECT site_id, record_no, 'wrong_score' AS problem, user_id FROM site_boards
WHERE abs(score - purple * (1 + 0.1 * legendaries)) > 0.005
UNION ALL
SELECT site_id, record_no, 'out_of_order', user_id FROM site_boards
QUALIFY [score, purple, legendaries]
    > lag([score, purple, legendaries]) OVER (PARTITION BY site_id ORDER BY record_no)
UNION ALL
SELECT site_id, record_no, 'repeated_player', user_id FROM with_id
QUALIFY record_no > min(record_no) OVER (PARTITION BY site_id, user_id)
UNION ALL
SELECT site_id, record_no, 'denied', user_id
FROM with_id SEMI JOIN site_denied USING (site_id, user_id)
UNION ALL
SELECT site_id, record_no, 'no_account', user_id
FROM with_id ANTI JOIN player_accounts USING (user_id)
"""

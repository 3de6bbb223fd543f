"""DuckDB SQL for the expected row counts in the erasure report."""

DELETED_PLAYER_ERASURE = """
WITH deleted AS (
    SELECT user_id FROM account_changes GROUP BY user_id
    HAVING arg_max(change_kind, (changed_at, change_id)) = 'delete'
),
stored AS (
    SELECT 'game_events' AS table_name, user_id, created_at AS stamp FROM game_events
    UNION ALL SELECT 'wallet_links', user_id, linked_at FROM wallet_links
    UNION ALL SELECT 'player_accounts', user_id, created_at FROM player_accounts
)
SELECT table_name, timezone('UTC', stamp)::DATE AS row_date, count(*) AS rows_before,
       count(deleted.user_id) AS rows_erased, count(DISTINCT deleted.user_id) AS players_erased,
       rows_before - rows_erased AS rows_after
FROM stored LEFT JOIN deleted ON stored.user_id = deleted.user_id
GROUP BY table_name, row_date
"""

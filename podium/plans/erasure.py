"""Hard-delete the data of deleted accounts from stored tables and their underlying files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.times import utc_date
from podium.operators.columns import union_batches
from podium.operators.joins import SaltedRows
from podium.operators.merges import CHANGE_ORDER, changes_to_states
from podium.operators.ordered import keep_last_per_key
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.store import StoredTable
from podium.sources.tables import Tables

# Table name -> (timestamp column, length of the date prefix used for daily or monthly partitions).
PERSONAL_DATA_TABLES = {
    "game_events": ("created_at", len("2025-09-23")),
    "wallet_links": ("linked_at", len("2025-09")),
    "player_accounts": ("created_at", len("2025-09")),
}


class IncompleteErasureError(OSError):
    """The rows were erased from the tables, but files from earlier runs may still contain them."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"delete these superseded folders to finish: {', '.join(folders)}"
        )
        self.folders = folders


def get_deleted_ids(changes: DataFrame) -> DataFrame:
    """Return the user ids whose latest change is a delete, whether or not they have an account."""
    latest_states = keep_last_per_key(
        changes_to_states(changes), ["user_id"], CHANGE_ORDER
    )
    return latest_states.filter("deleted").select("user_id")


def erase_players(
    table: StoredTable, user_ids: DataFrame, time_column: str
) -> DataFrame:
    """Delete all rows for ``user_ids`` from a table partitioned by ``period``.

    Only affected partitions are rewritten. Returns, per ``row_date``, the row counts before and
    after the delete and the number of rows and players erased.
    """
    row_date = utc_date(time_column).alias("row_date")
    flagged_ids = user_ids.withColumn("erased", F.lit(True))
    id_count = user_ids.count()
    flagged_rows = SaltedRows(table.read(), "user_id").join(
        flagged_ids, "left", id_count
    )
    counts = pin(
        flagged_rows.groupBy("period", row_date).agg(
            F.count("*").alias("rows_before"),
            F.count("erased").alias("rows_erased"),
            F.expr("count(DISTINCT if(erased, user_id, NULL)) AS players_erased"),
        )
    )
    [affected_periods] = (
        counts.filter("rows_erased > 0").agg(F.collect_set("period")).first()
    )
    if affected_periods:
        affected_rows = table.read(affected_periods)
        remaining_rows = SaltedRows(affected_rows, "user_id").join(
            user_ids, "left_anti", id_count
        )
        remaining_rows = remaining_rows.select(*affected_rows.columns).hint(
            "rebalance", "period"
        )
        table.replace_partitions(remaining_rows, clear=affected_periods)

    counts_after = (
        table.read().groupBy(row_date).count().toDF("date_after", "rows_after")
    )
    report = counts.join(counts_after, F.expr("row_date <=> date_after"), "left")
    return report.drop("period", "date_after").fillna({"rows_after": 0})


def deleted_player_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the events, wallet links and accounts, erase deleted players, and report row counts.

    Files that contained erased rows are deleted, but a run only deletes files it wrote itself.
    If new deletions supersede files from an earlier run, it raises an `IncompleteErasureError`
    listing their folders. Erasing the same players again is a no-op.
    """
    tables = Tables(spark, data_dir)
    base_dir = output_dir or unique_scratch_path(spark, "erasure")
    deleted_ids = pin(get_deleted_ids(tables.account_changes))
    reports = []
    stale_dirs = []
    for name, (time_column, prefix_length) in PERSONAL_DATA_TABLES.items():
        table = StoredTable(spark, f"{base_dir}/{name}", partition_by="period")
        if not table.exists():
            period = F.coalesce(
                F.left(utc_date(time_column), F.lit(prefix_length)), F.lit("undated")
            )
            with_period = tables.read(name).withColumn("period", period)
            table.replace(with_period.hint("rebalance", "period"))
        report = erase_players(table, deleted_ids, time_column)
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
        stale_dirs += table.remove_superseded()
    if stale_dirs:
        raise IncompleteErasureError(stale_dirs)
    return union_batches(reports)

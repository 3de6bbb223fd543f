"""Tables that are updated incrementally instead of being rebuilt from the full event log.

Each job loads a stored table from the input tables, batched by arrival time, and returns the table
as read back from storage. The merge logic is in `podium.operators.merges`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest, utc_datetime
from podium.operators import merges
from podium.operators.eligibility import (
    denied_ids,
    distinct_ids,
    flag_members,
    resolve_display_name,
)
from podium.operators.ordered import with_running_totals
from podium.operators.scoring import SCORE_COLUMNS
from podium.operators.site_files import parse_deny_ids, filter_by_kind
from podium.sources.csv_files import write_csv
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.store import KeyedTable, StoredTable
from podium.sources.tables import Tables

log = logging.getLogger(__name__)


def merge_new_events(
    table: KeyedTable | StoredTable,
    events: DataFrame,
    merge_fn: Callable[..., None],
    cuts: Sequence[datetime] = (),
    batch_numbers: Iterable[int] = (),
) -> None:
    """Merge the events that arrived after the table's high watermark.

    ``batch_numbers`` are 1-based. Batch n ends at the n-th timestamp in ``cuts`` (exclusive), and
    batches that were already merged are skipped. A number past the last cutoff covers all remaining
    events, which are merged as a new batch whenever there are any.
    """
    received_at = F.col("received_at")
    for batch_no in batch_numbers:
        batch_id = (
            batch_no if batch_no <= len(cuts) else max(batch_no, table.last_batch + 1)
        )
        if table.has_batch(batch_id):
            continue
        new_events = (
            events.filter(received_at < cuts[batch_no - 1])
            if batch_no <= len(cuts)
            else events
        )
        watermark, merged_count = table.progress or (None, 0)
        if watermark is not None:
            new_events = new_events.filter(
                received_at > F.timestamp_micros(F.lit(watermark))
            )
        new_watermark, new_count = new_events.agg(
            F.unix_micros(F.max(received_at)), F.count("*")
        ).first()
        if new_count or not table.has_batch(batch_no):
            merge_fn(
                table,
                new_events,
                batch_id,
                progress=(
                    (new_watermark, merged_count + new_count) if new_count else None
                ),
            )


def reset_if_outdated(table: KeyedTable | StoredTable, events: DataFrame) -> None:
    """Reset the table unless the log's row count up to its watermark matches the merged count."""
    if table.progress:
        watermark, merged_count = table.progress
        if (
            events.filter(
                F.col("received_at") <= F.timestamp_micros(F.lit(watermark))
            ).count()
            == merged_count
        ):
            return
        log.warning(
            "the log has changed behind the table's last event, so it is built again"
        )
    if table.exists():
        table.reset()


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    cuts: Sequence[datetime] = (
        utc_datetime(2025, 9, 25),
        utc_datetime(2025, 9, 27),
        utc_datetime(2025, 9, 30),
    ),
    runs: Sequence[Sequence[int]] = ((1, 2, 2, 3), (3, 4)),
) -> DataFrame:
    """Build the score table by upserting batches of events, applying each batch exactly once.

    ``runs`` lists the 1-based batch numbers delivered to each run of the job. By default one
    batch is delivered twice, and a restarted run begins with a batch that was already merged.
    The last batch is open-ended: a later run on the same ``output_dir`` adds new events to it.
    """
    path = output_dir or unique_scratch_path(spark, "score-table")
    events = Tables(spark, data_dir).events
    table = KeyedTable(spark, path, ["user_id"])
    merge_fn = partial(merges.merge_scores, contest=contest)
    reset_if_outdated(table, events)
    for batch_numbers in runs:
        merge_new_events(
            KeyedTable(spark, path, ["user_id"]), events, merge_fn, cuts, batch_numbers
        )
    last_batch = F.least("last_batch", F.lit(len(cuts) + 1)).alias("last_batch")
    return table.read().select(*SCORE_COLUMNS, last_batch)


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    built_at: datetime = utc_datetime(2025, 9, 27),
) -> DataFrame:
    """Build per-player daily totals as of ``built_at``, then refresh them with later arrivals.

    ``change`` shows whether the refresh inserted the row, updated it with late-arriving events or
    left it unchanged. A later run on the same ``output_dir`` merges any new events.
    """
    path = output_dir or unique_scratch_path(spark, "daily-totals")
    table = StoredTable(spark, path, partition_by="event_date")
    events = Tables(spark, data_dir).events
    reset_if_outdated(table, events)
    merge_new_events(
        table,
        events,
        partial(merges.merge_daily_totals, contest=contest),
        [built_at],
        (1, 2),
    )
    change_type = (
        F.when(F.col("first_batch") > 1, "new")
        .when(F.col("last_batch") > 1, "revised")
        .otherwise("same")
    )
    return table.read().select(
        "event_date",
        "user_id",
        "events",
        "purple",
        "legendaries",
        change_type.alias("change"),
    )


def account_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the account table and return it with the ``origin`` of each row."""
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark, output_dir or unique_scratch_path(spark, "accounts"), ["user_id"]
    )
    merges.init_accounts_table(table, tables.accounts)
    merges.merge_accounts(table, tables.account_changes)
    origin = (
        F.when(F.col("change_id").isNull(), "unchanged")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    accounts = merges.read_active_accounts(table)
    return accounts.select("user_id", "username", "created_at", origin.alias("origin"))


def display_name_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Store each player's display name history as an SCD Type 2 table with validity intervals.

    A change that keeps the display name creates no new version. A delete closes the current
    version without opening a new one.
    """
    tables = Tables(spark, data_dir)
    accounts = resolve_display_name(tables.accounts, contest.placeholder_names)
    changes = resolve_display_name(tables.account_changes, contest.placeholder_names)
    changed_ids = distinct_ids(changes)
    initial_states = merges.snapshot_to_states(
        accounts.join(changed_ids, "user_id", "left_semi")
    )
    versions = build_name_versions(
        initial_states.unionByName(merges.changes_to_states(changes).distinct())
    )
    unchanged_accounts = accounts.join(changed_ids, "user_id", "left_anti").select(
        "user_id", "username", F.lit(1).alias("version")
    )
    table = StoredTable(spark, output_dir or unique_scratch_path(spark, "name-history"))
    table.replace(versions.unionByName(unchanged_accounts, allowMissingColumns=True))
    return table.read()


def build_name_versions(states: DataFrame) -> DataFrame:
    """Collapse a player's consecutive same-name states into versions with validity intervals."""
    display_name = F.when(~F.col("deleted"), F.col("username")).alias("username")
    order_cols = merges.CHANGE_ORDER
    with_previous_name = with_running_totals(
        states.select("user_id", *order_cols, display_name),
        ["user_id"],
        order_cols,
        previous={"was": "username"},
    )
    name_changes = with_previous_name.filter(
        "username IS DISTINCT FROM was"
    ).withColumn("opens", F.col("username").isNotNull().cast("int"))
    name_changes = with_running_totals(
        name_changes, ["user_id"], order_cols, sums={"version": "opens"}
    )

    version_starts = name_changes.filter("opens = 1").select(
        "user_id",
        F.col("version").cast("int"),
        "username",
        F.col("changed_at").alias("valid_from"),
    )
    version_ends = name_changes.filter("was IS NOT NULL").select(
        "user_id",
        (F.col("version") - F.col("opens")).cast("int").alias("version"),
        F.col("changed_at").alias("valid_to"),
    )
    return version_starts.join(version_ends, ["user_id", "version"], "left")


def deny_list_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the main and per-site deny lists into a master CSV, and report each id's sources."""
    tables = Tables(spark, data_dir)
    site_entries = parse_deny_ids(filter_by_kind(tables.site_files, "deny"), "site_id")
    all_entries = site_entries.unionByName(
        denied_ids(tables.deny_list), allowMissingColumns=True
    )
    master_list = pin(
        all_entries.groupBy("user_id").agg(
            F.bool_or(F.col("site_id").isNull()).alias("in_main"),
            F.count("site_id").alias("sites"),
        )
    )
    ids = master_list.select(F.col("user_id").alias("userid"))
    write_csv(ids, output_dir or unique_scratch_path(spark, "master-deny-list"))
    return flag_members(master_list, tables.accounts, "has_account")

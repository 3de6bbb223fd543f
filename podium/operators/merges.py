"""Incremental merges of new batches into stored tables. Every merge is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.times import utc_date
from podium.operators.columns import union_batches
from podium.operators.metrics import scored_events
from podium.operators.ordered import keep_last_per_key
from podium.operators.ranking import board_order, top_n, project_board
from podium.operators.scoring import (
    SCORE_COLUMNS,
    metric_sums,
    score_events,
    with_score,
)
from podium.sources.scratch import pin
from podium.sources.store import KeyedTable, StoredTable

CHANGE_ORDER = ("changed_at", "change_id")


def merge_scores(
    table: KeyedTable,
    events: DataFrame,
    batch: int,
    contest: Contest = MAIN_CONTEST,
    progress: Sequence[int] | None = None,
) -> None:
    """Merge a batch of events into the stored scores, upserting only the batch's players."""
    if table.has_batch(batch):
        return
    scores = score_events(events, contest).withColumn("last_batch", F.lit(batch))
    if table.exists():
        deltas = pin(scores)
        totals = (
            deltas.unionByName(table.matching(deltas))
            .groupBy("user_id")
            .agg(*metric_sums(), F.max("last_batch").alias("last_batch"))
        )
        scores = with_score(totals, contest.bonus_rate)
    table.upsert(scores.select(*SCORE_COLUMNS, "last_batch"), batch, progress=progress)


def merge_daily_totals(
    table: StoredTable,
    events: DataFrame,
    batch: int,
    contest: Contest = MAIN_CONTEST,
    progress: Sequence[int] | None = None,
) -> None:
    """Merge a batch of events into daily totals, overwriting only the affected date partitions."""
    if table.has_batch(batch):
        return
    totals = (
        scored_events(events, contest)
        .filter("counted")
        .groupBy(utc_date("created_at").alias("event_date"), "user_id")
        .agg(F.count("*").alias("events"), *metric_sums())
        .withColumns({"first_batch": F.lit(batch), "last_batch": F.lit(batch)})
    )
    if table.exists():
        deltas = pin(totals)
        dates = [
            row.event_date for row in deltas.select("event_date").distinct().collect()
        ]
        totals = (
            deltas.unionByName(table.read().filter(F.col("event_date").isin(dates)))
            .groupBy("event_date", "user_id")
            .agg(
                F.sum("events").alias("events"),
                *metric_sums(),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
        )
    table.replace_partitions(
        totals.hint("rebalance", "event_date"), batch, progress=progress
    )


def snapshot_to_states(accounts: DataFrame) -> DataFrame:
    """Convert an account snapshot to state rows that sort before every change."""
    return accounts.select(
        "user_id",
        "username",
        "created_at",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change record to the resulting account state."""
    deleted = (F.col("change_kind") == "delete").alias("deleted")
    return changes.select("user_id", "username", "created_at", *CHANGE_ORDER, deleted)


def init_accounts_table(table: KeyedTable, accounts: DataFrame) -> None:
    """Initialize the accounts table from a snapshot, unless the table already exists."""
    if not table.exists():
        table.upsert(
            snapshot_to_states(accounts).withColumn("in_snapshot", F.lit(True))
        )


def merge_accounts(
    table: KeyedTable, changes: DataFrame, batch: int | None = None
) -> None:
    """Upsert each account's latest change into an initialized table, if newer than the stored state.

    A deleted account keeps a tombstone row marked ``deleted``, so that an older, late-arriving
    change cannot restore it.
    """
    latest = keep_last_per_key(changes_to_states(changes), ["user_id"], CHANGE_ORDER)
    version = F.struct(*CHANGE_ORDER)
    stored = table.matching(changes).select(
        "user_id", "in_snapshot", version.alias("stored_order")
    )
    updates = latest.join(stored, "user_id", "left").filter(
        F.col("stored_order").isNull() | (version > F.col("stored_order"))
    )
    table.upsert(updates.drop("stored_order").fillna({"in_snapshot": False}), batch)


def read_active_accounts(table: KeyedTable) -> DataFrame:
    """Read a merged accounts table, excluding deleted accounts."""
    return table.read().filter("NOT deleted")


def merge_leaders(
    table: StoredTable,
    affected_ids: DataFrame,
    updated_players: DataFrame,
    load_all_players: Callable[[], DataFrame],
    size: int,
    batch: int,
) -> DataFrame:
    """Incrementally update the leaders table and return a superset of the top ``size`` players.

    ``affected_ids`` holds the ids that the batch may have changed, and ``updated_players`` those of
    them that are currently eligible. The table stores up to ``2 * size`` players plus a ``floor``
    row, a cutoff that no eligible player outside the table ranks above. It is rebuilt from
    ``load_all_players`` only when fewer than ``size`` players remain above the cutoff.
    """

    def select_top(candidates: DataFrame) -> DataFrame:
        order = (*board_order(), F.asc("floor"))
        ranked = top_n(candidates, order, 2 * size + 1, "place")
        return pin(ranked.withColumn("floor", F.expr(f"floor OR place > {2 * size}")))

    def to_candidates(players: DataFrame) -> DataFrame:
        return project_board(players).withColumn("floor", F.lit(False))

    if not table.has_batch(batch):
        candidates = to_candidates(updated_players)
        if table.exists():
            # Keep the floor row even if the player it was derived from has changed rank.
            stored = table.read()
            unaffected = stored.filter("NOT floor").join(
                affected_ids, "user_id", "left_anti"
            )
            candidates = union_batches([candidates, unaffected, stored.filter("floor")])
        leaders = select_top(candidates)
        floor_rank = (
            leaders.filter("floor").agg(F.min("place")).first()[0] or 2 * size + 1
        )
        if floor_rank <= size:
            leaders = select_top(to_candidates(load_all_players()))
            floor_rank = 2 * size + 1
        table.replace(leaders.filter(F.col("place") <= floor_rank).drop("place"), batch)
    return table.read().filter("NOT floor").drop("floor")


def diff_winners(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rank and token changes for each player in either list of winners."""
    old, new = (winners.select("user_id", "rank", "tokens") for winners in (old, new))
    joined = old.toDF("user_id", "old_rank", "old_tokens").join(
        new.toDF("user_id", "new_rank", "new_tokens"), "user_id", "full"
    )
    action = (
        F.when(F.col("old_rank").isNull(), "insert")
        .when(F.col("new_rank").isNull(), "delete")
        .when(F.col("old_rank") != F.col("new_rank"), "update")
        .otherwise("keep")
    )
    return joined.select(
        "user_id",
        action.alias("action"),
        "old_rank",
        "new_rank",
        coalesce_zero("old_tokens").alias("old_tokens"),
        coalesce_zero("new_tokens").alias("new_tokens"),
        (coalesce_zero("new_tokens") - coalesce_zero("old_tokens")).alias("tokens_due"),
    )


def get_winners_as_of(corrections: StoredTable, revision: int) -> DataFrame:
    """Reconstruct the ledger as of the given revision."""
    records = corrections.read().filter(f"revision = {revision} AND action != 'delete'")
    return records.selectExpr("user_id", "new_rank AS rank", "new_tokens AS tokens")


def merge_ledger(
    ledger: KeyedTable, corrections: StoredTable, winners: DataFrame, revision: int
) -> None:
    """Record each player's correction, then update the ledger to match ``winners`` exactly."""
    diff = diff_winners(ledger.read() if ledger.exists() else winners.limit(0), winners)
    corrections.append(diff.withColumn("revision", F.lit(revision)), revision)
    deletes = corrections.read().filter(f"revision = {revision} AND action = 'delete'")
    ledger.upsert(get_winners_as_of(corrections, revision), revision, delete=deletes)

"""Prize payments: winner evidence, wallet transfers and corrections for late-arriving events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.operators.joins import broadcast_if_small
from podium.operators.merges import diff_winners, merge_ledger, get_winners_as_of
from podium.operators.metrics import counted_events
from podium.operators.ordered import keep_last_per_key
from podium.operators.prizes import prize_sum_exprs
from podium.operators.scoring import metric_sums
from podium.plans.leaderboard import (
    get_contenders,
    contest_payouts,
    build_payout_table,
    select_winners,
)
from podium.sources.csv_files import write_csv, write_players
from podium.sources.exports import read_export, write_export
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.store import KeyedTable, StoredTable
from podium.sources.tables import Tables


class EvidenceMismatchError(RuntimeError):
    """Raised when a winner's exported events do not reconcile with the published metrics."""


def export_evidence(
    events: DataFrame, winners: DataFrame, path: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Export the counted events of the ranked ``winners`` and return the export's player totals.

    Raises ``EvidenceMismatchError`` if a total differs from the player's metrics. Only the
    winners' payloads are parsed.
    """
    ranks = broadcast_if_small(
        winners.select("user_id", "rank"), contest.last_paid_rank
    )
    winner_events = events.join(ranks, "user_id")
    evidence = counted_events(winner_events, contest).select(
        *winner_events.columns, "purple", "legendaries"
    )
    write_export(evidence, path)

    totals = pin(
        read_export(events.sparkSession, path)
        .groupBy("rank", "user_id")
        .agg(
            F.count("*").alias("events"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *metric_sums(),
        )
    )
    mismatch = winners.join(
        totals, ["user_id", "purple", "legendaries"], "left_anti"
    ).first()
    if mismatch:
        raise EvidenceMismatchError(
            f"the evidence does not add up for rank {mismatch['rank']}"
        )
    return totals


def winner_evidence_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Export the events that make up each winner's score so prizes can be audited before payout."""
    tables = Tables(spark, data_dir)
    winners = pin(select_winners(get_contenders(tables, contest), contest))
    path = output_dir or unique_scratch_path(spark, "evidence")
    return export_evidence(tables.events, winners, path, contest)


def wallet_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Write one transfer per wallet, plus the winners whose prize is held for lack of a wallet.

    Uses each player's latest wallet link from before the contest ended. In the result, held prizes
    are aggregated into the row with a null wallet.
    """
    output_dir = output_dir or unique_scratch_path(spark, "transfers")
    winners = pin(contest_payouts(spark, data_dir, contest).filter("tokens > 0"))
    links = Tables(spark, data_dir).wallet_links.filter(
        F.col("linked_at") < contest.ends_at
    )
    winner_links = links.join(
        broadcast_if_small(winners, contest.board_size), "user_id", "left_semi"
    )
    latest_links = keep_last_per_key(
        winner_links, ["user_id"], ["linked_at", "link_id"]
    )
    prizes = pin(winners.join(latest_links.filter("wallet != ''"), "user_id", "left"))

    transfers = prizes.groupBy("wallet").agg(
        F.count("*").alias("players"),
        F.min("rank").alias("best_rank"),
        *prize_sum_exprs(),
    )
    write_csv(transfers.filter("wallet IS NOT NULL"), f"{output_dir}/transfers")
    held = prizes.filter("wallet IS NULL").select(
        "rank", "user_id", "username", "tokens", "usd"
    )
    write_players(held, f"{output_dir}/held")
    return transfers


def payout_ledger_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Merge late-arriving events into the ledger and return each player's under- or overpayment.

    The provisional ledger holds the winners based on events received before the contest ended.
    Each run whose winners differ from the ledger appends a revision to the corrections table.
    The result is the net change since the provisional ledger.
    """
    output_dir = output_dir or unique_scratch_path(spark, "ledger")
    ledger = KeyedTable(spark, f"{output_dir}/ledger", ["user_id"])
    corrections = StoredTable(spark, f"{output_dir}/corrections")

    def get_winners(tables: Tables) -> DataFrame:
        payouts = build_payout_table(
            get_contenders(tables, contest), tables.prize_lines, contest
        )
        return payouts.filter(F.col("rank") <= contest.last_paid_rank)

    tables = Tables(spark, data_dir)
    merge_ledger(
        ledger,
        corrections,
        get_winners(replace(tables, received_before=contest.ends_at)),
        0,
    )
    final_winners = pin(get_winners(tables))
    is_changed = "action != 'keep' OR tokens_due != 0"
    # Loops more than once only if an interrupted run recorded a revision without merging it.
    while (
        corrections.last_batch > ledger.last_batch
        or not diff_winners(ledger.read(), final_winners).filter(is_changed).isEmpty()
    ):
        merge_ledger(ledger, corrections, final_winners, ledger.last_batch + 1)
    return diff_winners(get_winners_as_of(corrections, 0), ledger.read())

"""Multi-account detection. A ring is a connected component of accounts that share wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.operators.eligibility import denied_ids, flag_denied
from podium.operators.graph import (
    find_nearest_sources,
    find_player_rings,
    propagate_risk,
    build_wallet_edges,
)
from podium.operators.joins import SaltedRows
from podium.operators.ranking import BOARD_COLUMNS, METRICS
from podium.plans.leaderboard import get_contenders, build_payout_table
from podium.sources.scratch import pin
from podium.sources.tables import Tables


def with_ring(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component label ``ring``. A player with no shared wallet forms a singleton ring."""
    labelled = players.join(find_player_rings(edges), "user_id", "left")
    return labelled.withColumn("ring", F.coalesce("ring", "user_id"))


def wallet_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked player's ring with its player, wallet and denied account counts.

    A ring is identified by its smallest user ID.
    """
    tables = Tables(spark, data_dir)
    edges = pin(build_wallet_edges(tables.wallet_links))
    # Attribute each wallet only to its hub player to avoid double counting.
    wallet_counts = edges.groupBy("user_id").agg(
        F.expr("count_if(user_id = hub) AS wallets")
    )
    members = pin(flag_denied(with_ring(wallet_counts, edges), tables.deny_list))
    ring_stats = members.groupBy("ring").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_players"),
        F.sum("wallets").alias("ring_wallets"),
        F.count_if("denied").alias("ring_denied"),
    )
    return (
        SaltedRows(members.select("user_id", "ring"), "ring")
        .join(ring_stats)
        .drop("ring")
    )


def deny_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared-wallet hops from each player to the nearest denied account."""
    tables = Tables(spark, data_dir)
    nearest = find_nearest_sources(
        build_wallet_edges(tables.wallet_links), denied_ids(tables.deny_list)
    )
    return nearest.withColumnRenamed("source", "nearest_denied")


def deny_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from denied accounts through shared wallets. High-degree wallets dilute it."""
    tables = Tables(spark, data_dir)
    edges = build_wallet_edges(tables.wallet_links)
    denied = denied_ids(tables.deny_list)
    return propagate_risk(edges, denied, steps, damping)


def one_prize_per_ring(
    spark: SparkSession, data_dir: str, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Compute payouts after deduplicating each ring to its highest-scoring account."""
    tables = Tables(spark, data_dir)
    players = with_ring(
        get_contenders(tables, contest), build_wallet_edges(tables.wallet_links)
    )
    sort_key = F.struct(*(-F.col(name) for name in METRICS), "user_id")
    best_per_ring = players.groupBy("ring").agg(
        F.min_by(F.struct(*BOARD_COLUMNS), sort_key).alias("best"),
        (F.count("*") - 1).alias("accounts_dropped"),
    )
    payouts = build_payout_table(
        best_per_ring.select("best.*", "accounts_dropped"), tables.prize_lines, contest
    )
    return payouts.select(
        "rank", "user_id", "username", "score", "tokens", "usd", "accounts_dropped"
    )

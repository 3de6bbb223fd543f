"""Pre-payout review queue listing every winner with their abuse signals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.payload import json_path_text
from podium.functions.times import in_time_range
from podium.models.predictions import deny_risk_model
from podium.operators.joins import broadcast_if_small
from podium.operators.metrics import extract_counted_metrics
from podium.operators.ranking import top_n
from podium.plans.abuse import (
    detect_reward_bursts,
    lucky_draw_outliers,
    reward_amount_outliers,
)
from podium.plans.leaderboard import contest_payouts
from podium.plans.quality import compute_duplicate_impact
from podium.plans.rings import wallet_rings
from podium.sources.scratch import pin, stage
from podium.sources.tables import Tables

# SQL predicates that each count as one signal, and the defaults for players with no findings.
ABUSE_SIGNALS = (
    "luck_z IS NOT NULL",
    "burst_peak IS NOT NULL",
    "outsized_rewards > 0",
    "inflation > 0",
    "ring_players > 1",
)
SIGNAL_DEFAULTS = {
    "outsized_rewards": 0,
    "inflation": 0,
    "ring_players": 1,
    "ring_denied": 0,
}


def winner_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Return winners with abuse signals and risk scores, by descending signal count, then rank.

    Draw outliers, reward outliers, rings and risk are computed over all players. Burst and
    duplicate detection need only the winners' events, which are staged once. The risk model is
    saved under ``output_dir``. Payloads are parsed once for payouts, both outlier checks and risk.
    """
    events = Tables(spark, data_dir).events
    metrics = stage(_get_review_metrics(events, contest))
    payouts = contest_payouts(spark, data_dir, contest, metrics)
    winners = payouts.filter(F.col("rank") <= contest.last_paid_rank)
    queue = pin(winners.select("user_id", "rank", "username", "tokens"))
    winner_ids = broadcast_if_small(queue.select("user_id"), contest.last_paid_rank)
    winner_events = stage(events.join(winner_ids, "user_id", "left_semi"))

    draw_outliers = lucky_draw_outliers(spark, data_dir, contest, metrics=metrics)
    reward_outliers = reward_amount_outliers(spark, data_dir, contest, metrics=metrics)
    reward_outliers = reward_outliers.groupBy("user_id").count()
    findings = [
        draw_outliers.selectExpr("user_id", "z AS luck_z"),
        detect_reward_bursts(winner_events, contest).selectExpr(
            "user_id", "peak AS burst_peak"
        ),
        reward_outliers.withColumnRenamed("count", "outsized_rewards"),
        compute_duplicate_impact(winner_events, contest).select("user_id", "inflation"),
        wallet_rings(spark, data_dir).select("user_id", "ring_players", "ring_denied"),
        deny_risk_model(spark, data_dir, output_dir, contest, metrics).select(
            "user_id", "risk"
        ),
    ]
    for finding in findings:
        queue = queue.join(
            finding.join(winner_ids, "user_id", "left_semi"), "user_id", "left"
        )

    signal_count = sum(F.expr(signal).cast("int") for signal in ABUSE_SIGNALS)
    queue = queue.fillna(SIGNAL_DEFAULTS).withColumn("signals", signal_count)
    sort_order = F.desc("signals"), F.asc("rank")
    sorted_queue = top_n(queue, sort_order, contest.last_paid_rank, "review_order")
    return sorted_queue.select("review_order", "rank", *queue.drop("rank").columns)


def _get_review_metrics(events: DataFrame, contest: Contest) -> DataFrame:
    """Extract metrics for the contest's counted events, plus all-time rewards as a baseline."""
    is_reward = F.col("event_name").isin(*contest.events.reward_events)
    in_window = in_time_range(F.col("created_at"), contest.starts_at, contest.ends_at)
    get_challenge = partial(json_path_text, path=contest.events.challenge_path)
    return extract_counted_metrics(
        events.filter(is_reward | in_window), contest, challenge=get_challenge
    )

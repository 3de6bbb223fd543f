"""Score and rank multiple contests in a single scan of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.times import DAY, period_index
from podium.operators.eligibility import (
    filter_accounts_ignoring_cutoff,
    drop_denied,
    filter_signup_before,
)
from podium.operators.joins import SaltedRows
from podium.operators.metrics import count_rarity, filter_event_window, scored_events
from podium.operators.ranking import top_n_by_id, top_n_by_name
from podium.operators.scoring import metric_sums, with_score


def join_events_to_contests(
    events: DataFrame, contests: DataFrame, base_contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Join each scored event to every contest whose window contains it, adding the contest's rules.

    ``legendaries`` is computed from that contest's bonus rarity. Payloads are parsed once, before
    the join. The join key is the day, so an event is only compared with contests active that day.
    """
    return _join_contest_windows(
        events, contests, _collect_contest_bounds(contests), base_contest
    )


def score_contests(
    events: DataFrame, contests: DataFrame, base_contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return one row per contest and scored player, with metrics and the rules needed downstream."""
    return _aggregate_scores(join_events_to_contests(events, contests, base_contest))


def rank_contests(
    events: DataFrame,
    accounts: DataFrame,
    deny_list: DataFrame,
    contests: DataFrame,
    base_contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Build each contest's leaderboard. Rules not in ``contests`` come from ``base_contest``."""
    bounds = _collect_contest_bounds(contests)
    scores = _aggregate_scores(
        _join_contest_windows(events, contests, bounds, base_contest)
    )
    scores_with_accounts = scores.join(
        drop_denied(filter_accounts_ignoring_cutoff(accounts, base_contest), deny_list),
        "user_id",
    )
    eligible = filter_signup_before(scores_with_accounts, F.col("signup_before"))
    leaderboards = top_n_by_id(eligible, bounds.largest_board, ["contest_id"]).filter(
        "position <= board_size"
    )
    return top_n_by_name(leaderboards, bounds.largest_board, ["contest_id"])


def _collect_contest_bounds(contests: DataFrame) -> Row:
    """Collect bounds for query planning: overall time range, total days and max leaderboard size."""
    has_valid_window = F.expr("starts_at < ends_at")
    num_days = period_index("ends_at", DAY) - period_index("starts_at", DAY) + 1
    return contests.agg(
        coalesce_zero(
            F.min(F.when(has_valid_window, F.unix_micros("starts_at")))
        ).alias("start"),
        coalesce_zero(F.max(F.when(has_valid_window, F.unix_micros("ends_at")))).alias(
            "end"
        ),
        coalesce_zero(F.sum(F.when(has_valid_window, num_days))).alias("days"),
        F.greatest(F.max("board_size"), F.lit(0)).alias("largest_board"),
    ).first()


def _join_contest_windows(
    events: DataFrame, contests: DataFrame, bounds: Row, base_contest: Contest
) -> DataFrame:
    start, end = (
        F.timestamp_micros(F.lit(bound)) for bound in (bounds.start, bounds.end)
    )
    metrics = scored_events(filter_event_window(events, start, end), base_contest)

    days = F.sequence(period_index("starts_at", DAY), period_index("ends_at", DAY))
    contest_days = (
        contests.filter("starts_at < ends_at")
        .drop("title")
        .withColumn("day", F.explode(days))
    )
    legendaries = count_rarity(F.col("rarities"), F.col("bonus_rarity")).cast("bigint")
    return (
        SaltedRows(metrics.withColumn("day", period_index("created_at", DAY)), "day")
        .join(contest_days, most_rows=bounds.days)
        .filter("created_at >= starts_at AND created_at < ends_at")
        .withColumn("legendaries", legendaries)
        .drop("day")
    )


def _aggregate_scores(contest_events: DataFrame) -> DataFrame:
    contest_cols = (
        "contest_id",
        "bonus_rate",
        "signup_before",
        "board_size",
        "last_paid_rank",
    )
    totals = (
        contest_events.filter("counted")
        .groupBy(*contest_cols, "user_id")
        .agg(*metric_sums())
    )
    return with_score(totals, F.col("bonus_rate"))

"""Detect scripted and coordinated play by accounts that are not yet on the deny list.

Each detector searches a player's entire history for its pattern, so extra, skipped or shifted
actions elsewhere do not mask it. It returns ``user_id``, a ``group_id`` shared by related accounts,
and human-readable ``evidence``. No detector uses the deny list as an input.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_index,
    utc_date,
)
from podium.operators.columns import union_batches
from podium.operators.eligibility import drop_denied
from podium.operators.graph import connected_components
from podium.operators.joins import SaltedRows, broadcast_if_small
from podium.operators.ordered import with_running_totals
from podium.operators.overlaps import find_overlapping_players
from podium.sources.scratch import pin, stage
from podium.sources.tables import Tables

_ACTIONS_PER_CHUNK = 500

# Players with roughly this many actions or more are treated as skewed keys and sorted across tasks.
# A 1% sample is enough to identify them, and the classification does not affect the result.
_LONG_HISTORY, _ACTIONS_PER_PROBE = 20_000, 100


@dataclass(frozen=True)
class Thresholds:
    """Thresholds at which each detector flags a player."""

    timer_gaps: int = 10
    timer_spread: Fraction = Fraction(6, 5)
    script_actions: int = 20
    lockstep_minutes: int = 12
    batch_accounts: int = 3
    batch_span: timedelta = timedelta(hours=168)
    hours_in_a_day: int = 23


def unusual_play_discovery(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per player and detected ``pattern``, across contests and practice mode.

    - ``timer``: ten consecutive gaps between actions, the longest at most 1.2 times the shortest.
    - ``shared_script``: a sequence of 20 actions shared with another player, unless a single
      action type makes up more than half of it.
    - ``lockstep``: 12 or more active minutes shared with another player, covering at least half of
      each player's active minutes.
    - ``signup_batch``: one of three or more accounts on a wallet, all created within seven days.
    - ``sleepless``: active in nearly every hour of a day.

    Denied players can be matched with other players, but are excluded from the output.
    """
    tables = Tables(spark, data_dir)
    overlap = max(thresholds.timer_gaps, thresholds.script_actions - 1)
    min_actions = min(
        thresholds.timer_gaps + 1,
        thresholds.script_actions,
        thresholds.lockstep_minutes,
        thresholds.hours_in_a_day,
    )
    events = tables.events.unionByName(tables.practice_events)
    chunks = stage(build_action_chunks(events, overlap, min_actions))
    non_overlapping_times = f"explode(slice(times, 1, {_ACTIONS_PER_CHUNK})) AS at"
    actions = chunks.selectExpr("user_id", non_overlapping_times)
    actions = actions.select("user_id", F.timestamp_micros("at").alias("created_at"))
    findings_by_pattern = {
        "timer": detect_timer_players(chunks, thresholds),
        "shared_script": detect_shared_scripts(chunks, thresholds),
        "lockstep": detect_lockstep_players(actions, thresholds),
        "signup_batch": detect_signup_batches(
            tables.accounts, tables.wallet_links, thresholds
        ),
        "sleepless": detect_sleepless_players(actions, thresholds),
    }
    labeled = [
        df.withColumn("pattern", F.lit(name))
        for name, df in findings_by_pattern.items()
    ]
    new_findings = drop_denied(union_batches(labeled), tables.deny_list)
    return new_findings.select("pattern", "user_id", "group_id", "evidence")


def build_action_chunks(
    events: DataFrame,
    overlap: int,
    min_actions: int,
    skew_threshold: int = _LONG_HISTORY,
) -> DataFrame:
    """Deduplicate, sort and chunk the actions of every player with at least ``min_actions``.

    ``times`` and ``names`` are bounded-size arrays that overlap the player's next chunk. Regular
    players are collected in a single shuffle; skewed players use distributed row numbering.
    """
    events = events.select("user_id", "created_at", "event_id", "event_name").dropna()
    sample = events.filter(
        F.pmod(F.xxhash64("*"), F.lit(_ACTIONS_PER_PROBE)) == 0
    ).distinct()
    sample_counts = sample.groupBy("user_id").count()
    skewed_ids = stage(
        sample_counts.filter(
            F.col("count") * _ACTIONS_PER_PROBE >= skew_threshold
        ).drop("count")
    )
    skewed_ids = broadcast_if_small(skewed_ids, skewed_ids.count())

    action = F.expr("struct(unix_micros(created_at) AS at, event_id, event_name)")
    chunk_starts = f"explode(sequence(1, size(times), {_ACTIONS_PER_CHUNK})) AS start"
    chunk_size = _ACTIONS_PER_CHUNK + overlap
    regular_chunks = (
        events.join(skewed_ids, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(action)).alias("own"))
        .filter(F.size("own") >= min_actions)
        .selectExpr(
            "user_id",
            "own.at times",
            "transform(own.event_name, n -> xxhash64(n)) names",
        )
        .selectExpr("*", chunk_starts)
        .select(
            "user_id",
            *(F.slice(c, "start", chunk_size).alias(c) for c in ("times", "names")),
        )
    )
    skewed_actions = number_distinct_actions(
        events.join(skewed_ids, "user_id", "left_semi")
    )
    return regular_chunks.unionByName(_chunk_actions(skewed_actions, overlap))


def number_distinct_actions(events: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate events, and add a per-player row number as ``step``."""
    order = ["created_at", "event_id", "event_name"]
    actions = (
        events.select("user_id", *order).dropna().distinct().withColumn("one", F.lit(1))
    )
    return with_running_totals(actions, ["user_id"], order, sums={"step": "one"}).drop(
        "one"
    )


def detect_timer_players(chunks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find players who act at regular intervals, grouped by the shortest one in whole seconds."""
    gaps_sql = (
        "transform(slice(times, 2, size(times)), (at, before) -> at - times[before])"
    )
    ngrams = _explode_ngrams(chunks, gaps_sql, thresholds.timer_gaps)
    min_gap = F.array_min("run")
    max_gap = F.array_max("run")
    max_ratio = thresholds.timer_spread
    is_regular = (min_gap > 0) & (
        max_gap * max_ratio.denominator <= min_gap * max_ratio.numerator
    )
    min_gap_seconds = F.min(min_gap / to_micros(SECOND)).alias("pace")
    findings = (
        ngrams.filter(is_regular)
        .groupBy("user_id")
        .agg(min_gap_seconds, F.count("*").alias("runs"))
    )
    return _format_findings(
        findings, F.expr("'every ' || bigint(pace) || ' s'"), "%s steady runs", "runs"
    )


def detect_shared_scripts(chunks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find players who share action n-grams.

    Each connected component forms a group, identified by one member's user id.
    """
    ngram_size = thresholds.script_actions
    # If one action makes up more than half of an n-gram, it is the middle element after sorting.
    other_action_count = F.expr(
        f"size(array_remove(run, sort_array(run)[{ngram_size // 2}]))"
    )
    varied_ngrams = _explode_ngrams(chunks, "names", ngram_size).filter(
        2 * other_action_count >= ngram_size
    )
    user_ngrams = stage(
        varied_ngrams.select("user_id", F.xxhash64("run").alias("run")).distinct()
    )
    ngram_stats = user_ngrams.groupBy("run").agg(
        F.min("user_id").alias("partner"), F.count("*").alias("n")
    )
    shared = pin(SaltedRows(user_ngrams, "run").join(ngram_stats.filter("n > 1")))
    groups = _group_connected_players(
        shared.select("user_id", "partner").filter("user_id != partner").distinct()
    )
    findings = shared.groupBy("user_id").count().join(groups, "user_id")
    return _format_findings(
        findings, F.col("group_id"), f"%s shared runs of {ngram_size} actions", "count"
    )


def detect_lockstep_players(actions: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find players who share enough active minutes with another player.

    Each connected component forms a group, identified by one member's user id.
    """
    minutes = actions.select(
        "user_id", period_index("created_at", MINUTE).alias("minute")
    )
    sorted_minutes = F.sort_array(F.collect_set("minute")).alias("minutes")
    active_minutes = minutes.groupBy("user_id").agg(sorted_minutes)
    active_minutes = stage(
        active_minutes.filter(F.size("minutes") >= thresholds.lockstep_minutes)
    )

    edges = stage(find_overlapping_players(active_minutes, thresholds.lockstep_minutes))
    groups = _group_connected_players(
        edges.drop("n").filter("user_id != partner").distinct()
    )
    findings = edges.groupBy("user_id").max("n").join(groups, "user_id")
    return _format_findings(
        findings, F.col("group_id"), "%s minutes shared with one player", "max(n)"
    )


def detect_signup_batches(
    accounts: DataFrame, wallet_links: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Find accounts that share a wallet and were created close together, grouped by wallet.

    A player who belongs to several batches is reported with the largest.
    """
    links = wallet_links.filter("wallet != ''").select("user_id", "wallet").distinct()
    signups = accounts.select(
        "user_id", F.unix_micros("created_at").alias("at")
    ).dropna()
    wallet_signups = pin(links.join(signups, "user_id"))
    wallet_stats = wallet_signups.groupBy("wallet").agg(
        F.expr("count(*) n"), F.expr("max(at) - min(at) span")
    )
    is_batch = (F.col("n") >= thresholds.batch_accounts) & (
        F.col("span") <= to_micros(thresholds.batch_span)
    )
    findings = (
        SaltedRows(wallet_signups, "wallet")
        .join(wallet_stats.filter(is_batch))
        .groupBy("user_id")
    )
    findings = findings.agg(F.max(F.struct("n", "wallet")).alias("largest"))
    return _format_findings(
        findings, F.col("largest.wallet"), "%s accounts on one wallet", "largest.n"
    )


def detect_sleepless_players(actions: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find players active in nearly every hour of a UTC day, grouped by the first such day."""
    hour_of_day = F.pmod(period_index("created_at", HOUR), 24).cast("int")
    active_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of_day))
    )
    findings = (
        actions.groupBy("user_id", utc_date("created_at").alias("day"))
        .agg(active_hours.alias("hours"))
        .filter(F.col("hours") >= thresholds.hours_in_a_day)
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"), F.count("*").alias("days"))
    )
    return _format_findings(
        findings, F.expr("'since ' || first_day"), "%s days without a rest", "days"
    )


def _chunk_actions(actions: DataFrame, overlap: int) -> DataFrame:
    """Collect each player's ``times`` and ``names`` into overlapping chunks of bounded size."""
    first_chunk = F.expr(f"greatest(step - 1 - {overlap}, 0) div {_ACTIONS_PER_CHUNK}")
    chunk_id = F.explode(
        F.sequence(first_chunk, F.expr(f"(step - 1) div {_ACTIONS_PER_CHUNK}"))
    )
    action = F.expr(
        "struct(step, unix_micros(created_at) AS at, xxhash64(event_name) AS name)"
    )
    grouped = actions.withColumn("stretch", chunk_id).groupBy("user_id", "stretch")
    chunks = grouped.agg(F.sort_array(F.collect_list(action)).alias("actions"))
    return chunks.selectExpr("user_id", "actions.at AS times", "actions.name AS names")


def _explode_ngrams(chunks: DataFrame, array_sql: str, ngram_size: int) -> DataFrame:
    """Return one ``run`` per n-gram that starts before a chunk's trailing overlap."""
    sequences = chunks.filter(F.size("times") >= ngram_size).selectExpr(
        "user_id", f"{array_sql} series"
    )
    last_start = f"least(size(series) - {ngram_size - 1}, {_ACTIONS_PER_CHUNK})"
    starts_sql = (
        f"explode(if({last_start} > 0, sequence(1, {last_start}), NULL)) AS start"
    )
    ngram_sql = f"slice(series, start, {ngram_size}) AS run"
    return sequences.selectExpr("*", starts_sql).selectExpr("user_id", ngram_sql)


def _group_connected_players(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("user_id", "group_id")


def _format_findings(
    findings: DataFrame, group_id: Column, template: str, count_col: str
) -> DataFrame:
    evidence = F.format_string(template, count_col).alias("evidence")
    return findings.select("user_id", group_id.alias("group_id"), evidence)

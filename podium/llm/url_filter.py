"""Point-in-time filtering of web captures, using the block and allow lists in effect at fetch time.

Each list is a change log with columns ``list_name``, ``pattern``, ``action`` (``add`` or
``remove``) and ``effective_at``. A pattern is a host, which also matches its subdomains, with an
optional path prefix. Only whole host labels and path segments are matched.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import to_keyed_rows
from podium.llm.urls import host_labels, path_segments
from podium.operators.joins import SaltedRows, broadcast_if_small
from podium.operators.ordered import with_running_totals
from podium.sources.scratch import Workspace, stage, workspace

_MIN_TIMESTAMP = "timestamp'0001-01-02 00:00:00Z'"
_MAX_TIMESTAMP = "timestamp'9999-12-30 00:00:00Z'"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive or null).

    Adding a listed pattern, removing an unlisted one and repeating an entry are no-ops. An addition
    takes precedence over a removal with the same timestamp. An entry with a null timestamp has
    always been in effect. Entries without a list name, a host or a valid action are ignored.
    """
    labels = host_labels(F.col("pattern"))
    segments = path_segments(F.col("pattern"))
    is_valid = (
        F.isnotnull("list_name")
        & F.col("action").isin("add", "remove")
        & (F.size(labels) > 0)
    )
    events_df = entries.filter(is_valid).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        F.expr(f"coalesce(effective_at, {_MIN_TIMESTAMP}) AS at"),
        F.expr("int(action = 'remove') AS removal"),
    )
    deduplicated_df = events_df.groupBy("list_name", "pattern", "at").agg(
        F.min("removal").alias("removal")
    )
    cumulative_df = with_running_totals(
        deduplicated_df, ["list_name", "pattern"], ["at"], sums={"removals": "removal"}
    )
    # Each run of additions, together with the removal that ends it, forms one interval.
    intervals_df = cumulative_df.groupBy(
        "list_name", "pattern", F.expr("removals - removal AS spell")
    ).agg(
        F.expr("min(at) FILTER (WHERE removal = 0) AS valid_from"),
        F.expr("max(at) FILTER (WHERE removal = 1) AS valid_to"),
    )
    return intervals_df.filter("valid_from IS NOT NULL").drop("spell")


def classify_captures(
    captures: DataFrame, entries: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Classify each capture (``page_id``, ``url``, ``fetched_at``) as blocked or allowed.

    ``active_lists`` contains the lists that matched the URL at fetch time. The most specific
    matching entry, by host labels and then path segments, takes precedence and is returned as
    ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. The capture is ``blocked`` unless
    that list is in ``allow_lists``. Ties are broken in favor of block lists, then by list name.

    URLs may be any length, and a null or empty URL matches nothing. A capture with a null timestamp
    is checked against the latest state of the lists. Ids may be null, duplicate rows are preserved,
    and other columns are ignored. Nothing is blocked if ``entries`` is empty, and the output is
    empty if ``captures`` is.
    """
    keyed_df = captures.select(
        "page_id", "url", "fetched_at", _capture_key().alias("key")
    )
    return keyed_df.join(
        _compute_decisions(captures, entries, allow_lists), "key", "left"
    ).selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "coalesce(NOT rule.allows, false) AS blocked",
        *(
            f"rule.{name}"
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        ),
        "coalesce(active_lists, array()) AS active_lists",
    )


def drop_blocked(
    captures: DataFrame, entries: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Drop the rows that `classify_captures` marks as blocked, preserving all input columns."""
    blocked_df = (
        _compute_decisions(captures, entries, allow_lists)
        .filter("NOT rule.allows")
        .select("key")
    )
    keyed_df = to_keyed_rows(captures, _capture_key())
    return keyed_df.join(
        broadcast_if_small(blocked_df, blocked_df.count()), "key", "anti"
    ).select("row.*")


def _compute_decisions(
    captures: DataFrame, entries: DataFrame, allow_lists: Collection[str]
) -> DataFrame:
    rule = F.struct(
        -F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
        -F.size(F.split("pattern", "/")),
        F.col("list_name").isin(list(allow_lists)).alias("allows"),
        *("list_name", "pattern", "valid_from", "valid_to"),
    )
    with workspace(captures.sparkSession, "url-filter") as work:
        intervals_df = work.stage(build_validity_intervals(entries))
        active_df = _as_of_join(
            _match_patterns(captures, intervals_df, work), intervals_df, work
        )
        active_lists = F.sort_array(F.collect_set("list_name")).alias("active_lists")
        return stage(
            active_df.groupBy("key").agg(F.min(rule).alias("rule"), active_lists)
        )


def _match_patterns(
    captures: DataFrame, intervals_df: DataFrame, work: Workspace
) -> DataFrame:
    """Return one row per capture and matching list pattern, regardless of validity interval."""
    patterns_df = work.stage(intervals_df.select("list_name", "pattern").distinct())
    num_patterns, max_labels, max_segments = patterns_df.agg(
        F.count("*"),
        F.max(F.size(host_labels(F.col("pattern")))),
        F.max(F.size(path_segments(F.col("pattern")))),
    ).first()
    # Truncate URLs to the maximum pattern depth, since longer prefixes cannot match.
    url_parts_df = captures.select(
        _capture_key().alias("key"),
        F.slice(host_labels(F.col("url")), 1, max_labels or 0).alias("labels"),
        F.slice(path_segments(F.col("url")), 1, max_segments or 0).alias("segments"),
    )
    prefixes_df = url_parts_df.filter("size(labels) > 0").selectExpr(
        "*", "explode(sequence(1, size(labels))) h"
    )
    prefixes_df = prefixes_df.selectExpr("*", "explode(sequence(0, size(segments))) p")
    pattern = _build_pattern(
        F.expr("slice(labels, 1, h)"), F.expr("slice(segments, 1, p)")
    )
    candidates = SaltedRows(
        prefixes_df.select("key", pattern.alias("pattern")), "pattern"
    )
    return candidates.join(patterns_df, most_rows=num_patterns)


def _as_of_join(
    matches_df: DataFrame, intervals_df: DataFrame, work: Workspace
) -> DataFrame:
    """Inner-join each match to the interval of its list and pattern that contains its fetch time.

    Uses a sweep line over the union of matches and interval endpoints. An interval adds its start
    and length when it opens and subtracts them when it closes, so the running sums at a match give
    the active interval. The timeline is range-partitioned, which spreads a skewed pattern across
    many tasks.
    """
    endpoints_df = intervals_df.selectExpr(
        "list_name",
        "pattern",
        "unix_micros(valid_from) AS first",
        "unix_micros(valid_to) - unix_micros(valid_from) AS length",
        "stack(2, valid_from, 1, valid_to, -1) AS (at, sign)",
    )
    endpoints_df = endpoints_df.filter("at IS NOT NULL").withColumns(
        {name: F.col(name) * F.col("sign") for name in ("first", "length")}
    )
    timestamped_df = matches_df.withColumn(
        "at", F.expr(f"coalesce(key.fetched_at, {_MAX_TIMESTAMP})")
    )
    timeline_df = work.stage(
        timestamped_df.unionByName(endpoints_df, allowMissingColumns=True)
    )
    sums = {"open": "sign", "since": "first", "lasting": "length"}
    # Endpoints have a null key, so they sort before matches with the same timestamp.
    cumulative_df = with_running_totals(
        timeline_df, ["list_name", "pattern"], ["at", "key"], sums
    )
    return cumulative_df.filter("key IS NOT NULL AND open > 0").selectExpr(
        "key",
        "list_name",
        "pattern",
        "timestamp_micros(since) AS valid_from",
        "timestamp_micros(since + nullif(lasting, 0)) AS valid_to",
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(labels), "."), segments)


def _capture_key() -> Column:
    return F.struct("page_id", "url", "fetched_at")

"""Per-event metrics parsed from payloads: reward amounts, drawn items and parse errors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest, EventFormat
from podium.functions import payload
from podium.functions.numbers import coalesce_zero
from podium.functions.reuse import reusable
from podium.functions.times import utc_date, in_time_range

PURPLE = "decimal(29,0)"


def filter_event_window(
    events: DataFrame, start: Column | datetime, end: Column | datetime
) -> DataFrame:
    """Keep events created between ``start`` (inclusive) and ``end`` (exclusive).

    If the log is partitioned by UTC ``event_date``, partitions outside the window are pruned.
    """
    if "event_date" in events.columns:
        start_date = utc_date(F.lit(start))
        end_date = utc_date(F.lit(end))
        events = events.filter(F.col("event_date").between(start_date, end_date))
    return events.filter(in_time_range(F.col("created_at"), start, end))


def filter_event_names(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep events whose name exactly matches one of ``names``."""
    return events.filter(F.col("event_name").isin(*names))


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id`` and ``created_at``."""
    return events.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def count_rarity(rarities: Column, rarity: Column | int) -> Column:
    """Count the items in a draw that have exactly this rarity."""
    return coalesce_zero(
        F.array_size(rarities) - F.array_size(F.array_remove(rarities, rarity))
    )


def with_metrics(
    events: DataFrame,
    contest: Contest = MAIN_CONTEST,
    **extractors: Callable[[Column], Column],
) -> DataFrame:
    """Parse each event's payload once and add its metric columns.

    - ``fault``: ``bad_json``, ``bad_amount``, ``bad_rarity`` or null. All of the following metrics
      are null for an invalid event.
    - ``direct``, ``nested`` and their sum ``purple``: reward amounts, or 0 for other events.
    - ``rarities``, and the counts ``items`` and ``legendaries``: a draw's items, otherwise none.
    - ``counted``: whether the event counts towards a player's score. It must be a valid reward or a
      valid non-empty draw, and have a player and a timestamp.

    Each of ``extractors`` adds a column of the same name, extracted from the same parsed document
    and null for invalid events. Payloads of unscored event types are never parsed.

    Events from `extract_counted_metrics` are already parsed and are returned unchanged.
    """
    if "payload" not in events.columns and {"counted", *extractors} <= {
        *events.columns
    }:
        return events
    payload.allow_duplicate_json_keys(events.sparkSession)
    is_valid = F.isnull("fault")
    document = F.col("document")
    extra_cols = {
        name: F.when(is_valid, extract(document))
        for name, extract in extractors.items()
    }
    metrics = events
    for step in (
        *_reading_steps(contest.events),
        _build_metric_columns(contest) | extra_cols,
    ):
        metrics = metrics.withColumns(step)
    return metrics.drop("document", "unreadable", "drawn")


def scored_events(events: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Return reward and draw events with their metrics, regardless of the contest window."""
    return with_metrics(
        filter_event_names(events, contest.events.scored_events), contest
    )


def contest_events(events: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Return reward and draw events within the contest window, with their metrics."""
    return scored_events(
        filter_event_window(events, contest.starts_at, contest.ends_at), contest
    )


def counted_events(events: DataFrame, contest: Contest = MAIN_CONTEST) -> DataFrame:
    """Return the events that count towards the contest's scores, with their metrics."""
    return contest_events(events, contest).filter("counted")


def extract_counted_metrics(
    events: DataFrame,
    contest: Contest = MAIN_CONTEST,
    **extractors: Callable[[Column], Column],
) -> DataFrame:
    """Return counted events with the payload replaced by their totals and ``extractors`` columns.

    The contest window is not applied. Once materialized, the result can replace the raw event log
    in several steps of the same contest.
    """
    scored = filter_event_names(events, contest.events.scored_events)
    counted = with_metrics(scored, contest, **extractors).filter("counted")
    metric_names = ("purple", "items", "legendaries", "counted", *extractors)
    return counted.select(
        "event_id", "user_id", "created_at", "event_name", *metric_names
    )


def explode_items(metrics: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per drawn item, with ``columns``, a 1-based ``item_no`` and ``rarity``."""
    return (
        metrics.select(*columns, "rarities")
        .select("*", F.posexplode("rarities").alias("item_no", "rarity"))
        .withColumn("item_no", F.col("item_no") + 1)
        .drop("rarities")
    )


@reusable
def _reading_steps(layout: EventFormat) -> tuple[dict[str, Column], ...]:
    event_name, raw_payload, document = map(
        F.col, ("event_name", "payload", "document")
    )
    is_reward = event_name.isin(*layout.reward_events)
    is_draw = event_name == layout.draw_event
    paths = {"direct": layout.direct_amount_path, "nested": layout.nested_amount_path}
    rarity_path = layout.items_path, layout.rarity_field
    should_parse = (is_reward | is_draw) & raw_payload.isNotNull()
    amounts = {
        source: payload.json_path_text(document, path) for source, path in paths.items()
    }
    raw_columns = {
        "unreadable": should_parse & ~payload.is_valid_json(document),
        **{source: F.when(is_reward, amount) for source, amount in amounts.items()},
        "drawn": F.when(
            is_draw & should_parse, payload.json_array_field(document, *rarity_path)
        ),
    }
    typed_columns = {
        "direct": payload.amount_or_zero(F.col("direct")),
        "nested": payload.amount_or_zero(F.col("nested")),
        "rarities": F.col("drawn").try_cast("array<int>"),
    }
    fault = (
        F.when(F.col("unreadable"), "bad_json")
        .when(F.expr("direct IS NULL OR nested IS NULL"), "bad_amount")
        .when(
            payload.has_cast_failures(F.col("drawn"), F.col("rarities")), "bad_rarity"
        )
    )
    return (
        {"document": F.when(should_parse, payload.parse_payload(raw_payload))},
        raw_columns,
        typed_columns,
        # Exploding a single-element array blocks predicate pushdown past this point. Otherwise each
        # filter on the metrics would parse the payload again.
        {"fault": F.explode(F.array(fault))},
    )


@reusable
def _build_metric_columns(contest: Contest) -> dict[str, Column]:
    rarities = F.col("rarities")
    is_valid = F.expr("fault IS NULL")
    values = {
        "direct": F.col("direct"),
        "nested": F.col("nested"),
        "rarities": rarities,
        "purple": F.expr("CAST(direct AS DECIMAL(19, 0)) + nested").cast(PURPLE),
        "items": coalesce_zero(F.array_size(rarities)).cast("bigint"),
        "legendaries": count_rarity(rarities, contest.bonus_rarity).cast("bigint"),
    }
    metrics = {name: F.when(is_valid, value) for name, value in values.items()}
    is_complete = F.expr(
        "user_id IS NOT NULL AND created_at IS NOT NULL AND event_name IS NOT NULL"
    )
    is_scorable = F.col("event_name").isin(*contest.events.reward_events) | (
        metrics["items"] > 0
    )
    return {**metrics, "counted": is_valid & is_complete & is_scorable}

"""Per-player predictions: cheating risk, final score and retention probability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.numbers import coalesce_zero
from podium.functions.times import DAY, EPOCH, HOUR, to_micros, in_time_range
from podium.models.features import build_activity_features, pace, build_wallet_features
from podium.models.training import (
    ModelRun,
    fit_and_predict,
    log1p_clipped,
    with_train_test_split,
)
from podium.operators.eligibility import distinct_ids, flag_denied
from podium.operators.metrics import counted_events
from podium.operators.scoring import boosted_score
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables

# Upper bound on the natural log of a score, which has at most 36 digits.
_MAX_LOG_SCORE = 83.0


def deny_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Predict each scored player's ``risk`` of belonging on the deny list, for pre-payout review.

    The model is trained on activity rate, legendary drop rate, account age and shared wallets.
    Pass ``metrics`` to reuse the precomputed output of `extract_counted_metrics` for the event log.
    """
    tables = Tables(spark, data_dir)
    players = (
        build_activity_features(metrics or tables.events, contest)
        .join(pace(tables.events), "user_id")
        .join(tables.accounts, "user_id", "left")
        .join(build_wallet_features(tables.wallet_links), "user_id", "left")
    )
    count_cols = (
        "rewards",
        "purple",
        "items",
        "legendaries",
        "events",
        "minutes",
        "peak",
        "partners",
    )
    features = {
        **{name: log1p_clipped(name) for name in count_cols},
        "quick_share": F.col("quick_share"),
        "luck": F.col("legendaries") / (F.col("items") + 5),
        "account_age": log1p_clipped(_time_until(contest.starts_at, "created_at", DAY)),
        "has_wallet": F.col("wallets").isNotNull(),
        "shares_wallet": coalesce_zero("partners") > 0,
    }
    labelled = flag_denied(players.withColumns(features), tables.deny_list)
    run = ModelRun(spark, output_dir or unique_scratch_path(spark, "deny-risk"))
    predictions = fit_and_predict(
        labelled.select("user_id", "denied", *features), [*features], "denied", run
    )
    return predictions.select(
        "user_id", "split", "denied", F.col("chance").alias("risk")
    )


def return_after_contest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    horizon: timedelta = timedelta(days=6),
) -> DataFrame:
    """Predict each scored player's ``probability`` of returning within ``horizon`` of contest end.

    The features are the player's activity before the contest ends and their account age.
    """
    tables = Tables(spark, data_dir)
    event_time = F.col("created_at")
    start, end = contest.starts_at, contest.ends_at
    activity = pace(
        tables.events.filter(event_time < end + horizon),
        until=end,
        earlier_events=event_time < start,
        closing_events=in_time_range(event_time, end - 2 * DAY, end),
        later_events=event_time >= end,
    )
    players = (
        distinct_ids(counted_events(tables.events, contest))
        .join(activity.withColumn("returned", F.col("later_events") > 0), "user_id")
        .join(tables.accounts, "user_id", "left")
    )
    count_cols = ("events", "minutes", "days", "earlier_events", "closing_events")
    features = {
        **{name: log1p_clipped(name) for name in count_cols},
        "quick_share": F.col("quick_share"),
        "idle_hours": log1p_clipped(_time_until(end, "last_at", HOUR)),
        "account_age": log1p_clipped(_time_until(end, "created_at", DAY)),
    }
    labelled = players.withColumns(features).select("user_id", "returned", *features)
    run = ModelRun(spark, output_dir or unique_scratch_path(spark, "return-model"))
    predictions = fit_and_predict(labelled, [*features], "returned", run)
    return predictions.select(
        "user_id", "split", "returned", F.col("chance").alias("probability")
    )


def final_score_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Forecast each player's final score at the contest midpoint, alongside the actual score.

    Fits a log-scale linear regression on first-half activity. Its test error is reported with that
    of a baseline that doubles the early score, which is also the fallback for an empty training set.
    """
    midpoint = contest.starts_at + (contest.ends_at - contest.starts_at) / 2
    count_cols = ("early_score", "events", "purple", "items", "legendaries")
    features = {
        **{f"log_{name}": log1p_clipped(name) for name in count_cols},
        "has_points": F.col("early_score") > 0,
        "idle_hours": log1p_clipped(_time_until(midpoint, "last_at", HOUR)),
        "playing_hours": log1p_clipped(_time_until(midpoint, "first_at", HOUR)),
    }
    first_half = _build_first_half_features(
        Tables(spark, data_dir).events, midpoint, contest
    )
    players = pin(
        with_train_test_split(first_half).withColumns(
            {**features, "label": log1p_clipped("final_score")}
        )
    )

    run = ModelRun(spark, output_dir or unique_scratch_path(spark, "score-forecast"))
    train_df = players.filter("split = 'train'")
    if train_df.isEmpty():
        stages, score_expr = [], "2 * double(early_score)"
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        stages = [
            assembler,
            LinearRegression(regParam=1e-3).fit(assembler.transform(train_df)),
        ]
        score_expr = f"expm1(least(greatest(prediction, 0), {_MAX_LOG_SCORE}))"
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {score_expr} AS predicted_score FROM __THIS__"
    )
    predictions = run.save_and_reload(*stages, postprocessor).transform(players)

    def mean_squared_log_error(prediction: Column) -> Column:
        return F.avg((log1p_clipped(prediction) - F.col("label")) ** 2)

    eval_metrics = predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_players"),
        mean_squared_log_error(F.col("predicted_score")).alias("mean_error"),
        mean_squared_log_error(2 * F.col("early_score")).alias(
            "mean_error_of_doubling"
        ),
    )
    run.report(eval_metrics.first().asDict())
    return predictions.select(
        "user_id", "split", "early_score", "final_score", "predicted_score"
    )


def _build_first_half_features(
    events: DataFrame, midpoint: datetime, contest: Contest
) -> DataFrame:
    """Aggregate each player's contest activity before ``midpoint``, plus their ``final_score``."""

    def before_midpoint(name: str) -> Column:
        return F.when(F.col("created_at") < midpoint, F.col(name))

    bonus_rate = contest.bonus_rate
    players = (
        counted_events(events, contest)
        .groupBy("user_id")
        .agg(
            boosted_score(F.sum("purple"), F.sum("legendaries"), bonus_rate).alias(
                "final_score"
            ),
            F.count(before_midpoint("created_at")).alias("events"),
            F.min(before_midpoint("created_at")).alias("first_at"),
            F.max(before_midpoint("created_at")).alias("last_at"),
            *(
                F.sum(before_midpoint(name)).alias(name)
                for name in ("purple", "items", "legendaries")
            ),
        )
    )
    early_score = boosted_score("purple", "legendaries", bonus_rate)
    return players.filter("events > 0").withColumn("early_score", early_score)


def _time_until(reference_time: datetime, column: str, unit: timedelta) -> Column:
    return (to_micros(reference_time - EPOCH) - F.unix_micros(column)) / to_micros(unit)

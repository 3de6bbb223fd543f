"""Tests for model quality on held-out players and model behaviour with insufficient data."""

import json
import math

import numpy as np
import pytest

from podium.models import predictions
from podium.models.features import pace
from podium.models.segments import FEATURE_COLUMNS, player_segments
from tests.support import (
    MID_CONTEST,
    after_mid_contest,
    claim_event,
    data_dir,
    make_df,
    rows,
)


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def clipped_log1p(values):
    return np.log1p(values.astype(float).clip(lower=0))


def read_quality_report(output_dir):
    [report_path] = output_dir.glob("run-*/quality.json")
    assert (report_path.parent / "model").is_dir()
    return json.loads(report_path.read_text())


@pytest.mark.parametrize(
    ("job", "label", "chance", "least_area"),
    [
        (predictions.deny_risk_model, "denied", "risk", 0.75),
        (predictions.return_after_contest_model, "returned", "probability", 0.65),
    ],
)
def test_classifiers_meet_min_auc_on_held_out_players(
    spark, tmp_path, job, label, chance, least_area
):
    players = job(spark, data_dir("sf0.01"), str(tmp_path)).toArrow().to_pandas()
    assert players.user_id.is_unique and players[chance].between(0, 1).all()
    assert (
        (players.split == "test") == players.user_id.str[-1].isin(list("012"))
    ).all()
    test_set = players[players.split == "test"]
    auc = area_under_roc(test_set[label], test_set[chance])
    assert auc >= least_area
    assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_forecast_outperforms_doubling_baseline(spark, tmp_path):
    forecast_df = predictions.final_score_forecast(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    test_set = forecast_df.where("split = 'test'").toArrow().to_pandas()
    model_msle, baseline_msle = (
        ((clipped_log1p(predicted) - clipped_log1p(test_set.final_score)) ** 2).mean()
        for predicted in (test_set.predicted_score, 2 * test_set.early_score)
    )
    assert len(test_set) >= 500 and np.isfinite(test_set.predicted_score).all()
    assert model_msle < baseline_msle
    assert read_quality_report(tmp_path)["mean_error"] == pytest.approx(model_msle)


def test_segments_explain_most_of_the_variance(spark, tmp_path):
    players = (
        player_segments(spark, data_dir("sf0.01"), str(tmp_path)).toArrow().to_pandas()
    )
    features = clipped_log1p(players[list(FEATURE_COLUMNS)])
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(players.segment).transform("mean")
    assert set(players.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()
    assert players.groupby(list(FEATURE_COLUMNS)).segment.nunique().max() == 1
    assert read_quality_report(tmp_path)


def test_held_out_labels_do_not_leak_into_training(spark, write_tables):
    events = [claim_event(user, int(user)) for user in ("10", "11", "15", "16")]
    folder = write_tables(game_events=events, deny_list=[("10",)])
    assert (
        len(set(rows(predictions.deny_risk_model(spark, folder).select("risk")))) == 1
    )


def test_forecast_handles_zero_or_one_training_player(spark, write_tables):
    def predict_scores(*events):
        forecast_df = predictions.final_score_forecast(
            spark, write_tables(game_events=events)
        )
        return [score for [score] in rows(forecast_df.select("predicted_score"))]

    assert predict_scores(claim_event("10", 4), claim_event("11", -3)) == [-6, 8]
    assert all(
        map(
            math.isfinite,
            predict_scores(claim_event("10", 2**62), claim_event("15", 3)),
        )
    )


@pytest.mark.parametrize("players", [0, 1, 3])
def test_identical_players_share_one_segment(spark, write_tables, players):
    folder = write_tables(
        game_events=[claim_event(str(user), 5) for user in range(players)]
    )
    assert rows(player_segments(spark, folder).select("segment")) == [(0,)] * players


def test_pace_features_are_zero_without_events_before_cutoff(spark):
    events_df = make_df(
        spark,
        "game_events",
        [claim_event("old", 1, at=after_mid_contest(days=-1))] * 2
        + [claim_event("new", 1)],
    )
    pace_df = pace(
        events_df, until=MID_CONTEST, later=events_df.created_at >= MID_CONTEST
    )
    actual = rows(pace_df.select("user_id", "events", "quick_share", "later"))
    assert actual == [("new", 0, 0, 1), ("old", 2, 0.5, 0)]

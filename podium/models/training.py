"""Shared training utilities: train/test splitting, model persistence and evaluation."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.files import Folder
from podium.sources.scratch import pin

log = logging.getLogger(__name__)


def with_train_test_split(players: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` for ids that end in 0, 1 or 2, and otherwise ``train``."""
    is_test = F.right("user_id", F.lit(1)).isin("0", "1", "2")
    return players.withColumn("split", F.when(is_test, "test").otherwise("train"))


def log1p_clipped(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` to compress heavy-tailed counts, treating nulls and negatives as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


class ModelRun:
    """A new output directory for one training run's fitted ``model`` and ``quality.json``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._folder = Folder(spark, f"{output_dir}/run-{uuid.uuid4().hex[:12]}")

    def save_and_reload(self, *stages: Transformer) -> PipelineModel:
        """Save the stages as a pipeline and reload it, so predictions exercise the saved model."""
        path = f"{self._folder.path}/model"
        PipelineModel(list(stages)).save(path)
        return PipelineModel.load(path)

    def report(self, eval_metrics: Mapping[str, float | None]) -> None:
        self._folder.create_text("quality.json", json.dumps(eval_metrics))
        log.info("trained %s: %s", self._folder.path, eval_metrics)


def fit_and_predict(
    players: DataFrame, feature_cols: Sequence[str], label_col: str, run: ModelRun
) -> DataFrame:
    """Add ``split`` and ``chance``, the predicted probability that ``label_col`` is true.

    Fits a logistic regression on the training split and reports ROC AUC on the test split. If the
    training split is missing either class, predicts a constant smoothed base rate instead.
    """
    examples = pin(
        with_train_test_split(players).withColumn(
            "label", F.col(label_col).cast("double")
        )
    )
    count_rows = examples.groupBy("split", "label").count().collect()
    class_counts = {(split, label): count for split, label, count in count_rows}
    train_positives = class_counts.get(("train", 1), 0)
    train_negatives = class_counts.get(("train", 0), 0)

    if train_positives and train_negatives:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        train_df = assembler.transform(examples.filter("split = 'train'"))
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-3).fit(train_df)
        model_output = run.save_and_reload(assembler, model).transform(examples)
        predictions = model_output.withColumn(
            "chance", vector_to_array("probability")[1]
        )
    else:
        base_rate = (train_positives + 1) / (train_positives + train_negatives + 2)
        constant_model = SQLTransformer(
            statement=f"SELECT *, {base_rate}D AS chance FROM __THIS__"
        )
        predictions = run.save_and_reload(constant_model).transform(examples)

    test_positives = class_counts.get(("test", 1), 0)
    test_negatives = class_counts.get(("test", 0), 0)
    auc = None
    if test_positives and test_negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance")
        auc = evaluator.evaluate(predictions.filter("split = 'test'"))
    run.report(
        {
            "test_positives": test_positives,
            "test_negatives": test_negatives,
            "area_under_roc": auc,
        }
    )
    return predictions.select(*players.columns, "split", "chance")

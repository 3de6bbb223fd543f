"""Player segmentation by clustering on reward and item-draw activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.models.features import build_activity_features
from podium.models.training import ModelRun
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables

FEATURE_COLUMNS = ("rewards", "purple", "items", "legendaries")


def player_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contest: Contest = MAIN_CONTEST,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign each scored player a ``segment`` using k-means on standardized log features.

    The saved model includes the scaler and centroids, so it can be applied to other contests.
    """
    activity = build_activity_features(Tables(spark, data_dir).events, contest)
    players = pin(activity.select("user_id", *FEATURE_COLUMNS))
    if players.isEmpty():
        return players.withColumn("segment", F.lit(0))

    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in FEATURE_COLUMNS
    )
    log_transformer = SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[f"log_{name}" for name in FEATURE_COLUMNS], outputCol="point"
    )
    assembled = assembler.transform(log_transformer.transform(players))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        assembled
    )
    if scaler.std.numNonzeros():
        kmeans = KMeans(k=segments, seed=seed, tol=0.02, predictionCol="segment")
        cluster_model = kmeans.fit(scaler.transform(assembled))
        squared_distance = cluster_model.summary.trainingCost
    else:
        # K-means fails on a single distinct point. The scaler's mean is then the only centroid.
        cluster_model = SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")
        squared_distance = 0.0

    run = ModelRun(spark, output_dir or unique_scratch_path(spark, "segments"))
    model = run.save_and_reload(log_transformer, assembler, scaler, cluster_model)
    run.report({"squared_distance": squared_distance})
    return model.transform(players).select(*players.columns, "segment")

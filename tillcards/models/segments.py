"""Segmentation using k-means on standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from tillcards.models.layout import repartition_deterministically
from tillcards.session import materialize

RESTARTS = 3


def with_segments(
    df: DataFrame, key: str, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add `segment`, numbered from 0 in order of each segment's mean of the first feature.

    Features are standardized to mean 0 and variance 1, and constant features are ignored. The best
    of several restarts is used. Fewer than `num_segments` distinct rows produce fewer segments.
    """
    df = materialize(df)
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in feature_cols]
    row_count, *moments = df.agg(count("*"), *stat_exprs).first()
    if not row_count:
        return df.withColumn("segment", lit(None).cast("int"))
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    features_df = df.withColumn("features", array_to_vector(array(*scaled)))
    # Use one initialization step per segment so a few extreme outliers cannot consume every step.
    # Only the row solver handles having fewer distinct rows than segments.
    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, maxIter=200, tol=1e-4, solver="row"
    )
    train_df = repartition_deterministically(features_df, key, row_count)
    model = min(
        (kmeans.setSeed(seed).fit(train_df) for seed in range(RESTARTS)),
        key=_model_selection_key,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*df.columns, segment)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty_clusters, model.summary.trainingCost

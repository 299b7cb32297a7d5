"""Segment applications by credit history, using k-means on standardised, log-transformed features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillbook.credit.features import FEATURES
from tillbook.operators.kmeans import (
    distance_to,
    find_centres,
    mean_point,
    nearest_centre,
)
from tillbook.operators.reshape import aggregate_to_rows
from tillbook.sources.scratch import checkpoint, materialize
from tillbook.sources.versions import VersionedFolder

_DIMENSIONS = len(FEATURES)


def run_segment_job(
    scoring_df: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Publish the ``scaling`` statistics and segment ``centres``, and return every row with its ``segment`` and its
    ``distance`` from that segment's centroid.
    """
    df = checkpoint(scoring_df)
    if df.isEmpty():
        return df.withColumns({"segment": lit(0), "distance": lit(0.0)})

    with VersionedFolder(df.sparkSession, model_dir).publish() as staging:
        scaling_stats = materialize(_compute_scaling_stats(df), staging.path("scaling"))
        points = df.withColumn("point", _standardise_features(scaling_stats))
        assignments = points.withColumn(
            "segment", nearest_centre(find_centres(points, _DIMENSIONS, num_segments))
        )
        means = assignments.groupBy("segment").agg(
            mean_point(lit(1), _DIMENSIONS).alias("centre"), count("*").alias("members")
        )
        centres = materialize(means, staging.path("centres"))

    joined_df = assignments.join(broadcast(centres), "segment")
    return joined_df.select(
        *df.columns,
        "segment",
        distance_to(col("centre"), _DIMENSIONS).alias("distance")
    )


def _log_transform(feature: str) -> Column:
    return log1p(greatest(feature, lit(0)))


def _compute_scaling_stats(df: DataFrame) -> DataFrame:
    return aggregate_to_rows(
        df,
        (
            {
                "feature_name": name,
                "mean": avg(_log_transform(name)),
                "deviation": stddev_pop(_log_transform(name)),
            }
            for name in FEATURES
        ),
    )


def _standardise_features(scaling_stats: DataFrame) -> Column:
    z_scores = {
        name: (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling_stats.collect()
    }
    return array(*(z_scores[name] for name in FEATURES))

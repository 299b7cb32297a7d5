"""K-means for low-dimensional points, running many restarts in each pass over the data.

With few restarts, k-means often converges to a poor local optimum, and running restarts sequentially would cost one
scan per restart and iteration. Each scan therefore updates all restarts at once. Duplicate points are pre-aggregated
into weights, and a scan returns one row per restart and centre regardless of the number of points.
"""

import json
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from tillbook.sources.scratch import checkpoint

Centres = list[list[float]]

_NUM_RESTARTS = 48
_MAX_ITERATIONS = 100
# Stop when an iteration's relative improvement in the best cost falls below this threshold.
_TOLERANCE = 0.002


def find_centres(points: DataFrame, dimensions: int, k: int) -> Centres:
    """Fit ``k`` cluster centres to the array column ``point``, with no empty clusters.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct points.
    """
    weighted_df = checkpoint(points.groupBy("point").agg(count("*").alias("weight")))
    k = min(k, weighted_df.count())
    if not k:
        return []
    sq_distances = _squared_distances(col("centres"), dimensions, k)
    restarts: list[Centres] = [[] for _ in range(_NUM_RESTARTS)]
    best_cost, best_centres = float("inf"), []
    for _ in range(_MAX_ITERATIONS):
        for _ in range(k - min(map(len, restarts))):
            restarts = _add_centres(weighted_df, restarts, sq_distances, k)
        costs, new_centres = _update_centres(
            weighted_df, restarts, sq_distances, dimensions
        )
        candidates = [
            (cost, centres)
            for cost, centres, means in zip(costs, restarts, new_centres)
            if len(means) == k
        ]
        previous_cost, (best_cost, best_centres) = best_cost, min(
            [(best_cost, best_centres), *candidates]
        )
        if best_cost >= previous_cost * (1 - _TOLERANCE):
            break
        restarts = new_centres
    return sorted(best_centres)


def distance_to(centre: Column, dimensions: int) -> Column:
    """Return the Euclidean distance from ``point`` to ``centre``."""
    return sqrt(_squared_distance(centre, dimensions))


def nearest_centre(centres: Centres) -> Column:
    """Return the index in ``centres`` of the centre nearest to ``point``."""
    return _argmin(_squared_distances(lit(centres), len(centres[0]), len(centres)))


def mean_point(weight: Column, dimensions: int) -> Column:
    """Return an aggregate expression for the weighted mean of ``point``."""
    return array(
        *(
            F.sum(get("point", axis) * weight) / F.sum(weight)
            for axis in range(dimensions)
        )
    )


def _add_centres(
    weighted_df: DataFrame, restarts: list[Centres], sq_distances: Column, k: int
) -> list[Centres]:
    """Add a centre to each restart with fewer than ``k``, sampled by weight times squared distance (k-means++)."""
    sampling_weight = col("weight") * coalesce(array_min("squares"), lit(1.0))
    uniform = (
        shiftrightunsigned(xxhash64("restart", array_size("centres"), "point"), 12)
        + 0.5
    ) / 2**52
    # Weighted sampling: minimising an exponential variate divided by the weight picks points in proportion to weight.
    samples = dict(
        _explode_restarts(weighted_df, restarts, sq_distances)
        .filter(array_size("centres") < k)
        .groupBy("restart")
        .agg(min_by("point", try_divide(-log(uniform), sampling_weight)))
        .collect()
    )
    return [
        [*centres, samples[index]] if samples.get(index) else centres
        for index, centres in enumerate(restarts)
    ]


def _update_centres(
    weighted_df: DataFrame,
    restarts: list[Centres],
    sq_distances: Column,
    dimensions: int,
) -> tuple[list[float], list[Centres]]:
    """Return each restart's cost and the means of its non-empty clusters."""
    clusters = (
        _explode_restarts(weighted_df, restarts, sq_distances)
        .groupBy("restart", _argmin(col("squares")))
        .agg(
            mean_point(col("weight"), dimensions),
            F.sum(col("weight") * array_min("squares")),
        )
    )
    costs = [0.0] * len(restarts)
    new_centres = [[] for _ in restarts]
    for restart, _, mean, cost in sorted(clusters.collect()):
        costs[restart] += cost
        new_centres[restart].append(mean)
    return costs, new_centres


def _explode_restarts(
    df: DataFrame, restarts: list[Centres], sq_distances: Column
) -> DataFrame:
    restarts_array = from_json(lit(json.dumps(restarts)), "array<array<array<double>>>")
    return df.select(
        "*", posexplode(restarts_array).alias("restart", "centres")
    ).withColumn("squares", sq_distances)


def _squared_distance(centre: Column, dimensions: int) -> Column:
    diffs = (get("point", axis) - get(centre, axis) for axis in range(dimensions))
    return reduce(add, (diff * diff for diff in diffs))


def _squared_distances(centres: Column, dimensions: int, k: int) -> Column:
    """Return an array of squared distances to ``k`` centres, with null for each missing centre."""
    return array(
        *(_squared_distance(get(centres, index), dimensions) for index in range(k))
    )


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")

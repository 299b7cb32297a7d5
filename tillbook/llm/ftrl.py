"""Distributed logistic regression using FTRL-Proximal (McMahan et al., 2013).

Per-coordinate learning rates decay with the accumulated squared gradients, and a weight stays exactly zero until its
accumulated gradient exceeds the L1 penalty. Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010):
in each round every shard runs online updates starting from the shared state, and Spark averages the resulting states.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from tillbook.llm.arrays import unpack_list_array
from tillbook.llm.tasks import ship_package


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer. ``alpha`` and ``beta`` set learning rates; ``l1`` and ``l2`` penalize a pass's total log loss."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 1.0
    shards: int = 4
    rounds: int = 5
    passes_per_round: int = 3

    def fit(
        self,
        examples: DataFrame,
        feature_values: np.ndarray,
        positive_weight: float = 1.0,
    ) -> np.ndarray:
        """Fit weights to rows with a unique ``example_id``, a ``label`` of 0 or 1, and distinct ``coordinates``.

        Coordinate j has the value ``feature_values[j]`` wherever it is present. Coordinate 0 is the unregularized
        intercept and must be present in every example. Examples with label 1 are weighted by ``positive_weight``.
        Each shard must fit in a task's memory.
        """
        spark = examples.sparkSession
        ship_package(spark)
        shards = examples.groupBy(
            pmod(xxhash64("example_id"), lit(self.shards)).alias("shard")
        )
        z, n = np.zeros((2, len(feature_values)))
        for round_number in range(self.rounds):
            state = spark.sparkContext.broadcast(
                (z, n, feature_values, np.array([1.0, positive_weight]))
            )
            train = partial(
                self._train_shard, state, round_number * self.passes_per_round
            )
            shard_states = shards.applyInArrow(
                lambda shard: train(shard), "coordinate bigint, z double, n double"
            )
            mean_state = shard_states.groupBy("coordinate").agg(
                avg("z").alias("z"), avg("n").alias("n")
            )
            mean_state = mean_state.toArrow().sort_by("coordinate")
            state.unpersist()
            if len(mean_state):
                z = mean_state["z"].to_numpy()
                n = mean_state["n"].to_numpy()
        return self.weights(z, n, self.rounds * self.passes_per_round)

    def weights(self, z: np.ndarray, n: np.ndarray, passes: float) -> np.ndarray:
        """Compute weights with the proximal step. The first coordinate must be the intercept."""
        penalty_scale = passes / self.shards
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1 * penalty_scale, 0)
        thresholded_z[0] = z[0]
        return -thresholded_z / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * penalty_scale
        )

    def _train_shard(
        self, state: Broadcast, completed_passes: int, shard: pa.Table
    ) -> pa.Table:
        z, n, feature_values, class_weights = (array.copy() for array in state.value)
        shard = shard.sort_by("example_id")
        coordinates, offsets = unpack_list_array(shard["coordinates"])
        labels = shard["label"].to_numpy()
        for epoch in range(completed_passes, completed_passes + self.passes_per_round):
            for step, row in enumerate(
                np.random.default_rng(epoch).permutation(len(shard))
            ):
                indices = coordinates[offsets[row] : offsets[row + 1]]
                x, n_old = feature_values[indices], n[indices]
                weights = self.weights(z[indices], n_old, epoch + step / len(shard))
                gradient = (
                    class_weights[labels[row]]
                    * (sigmoid(weights @ x) - labels[row])
                    * x
                )
                n[indices] = n_new = n_old + gradient**2
                z[indices] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        return pa.table({"coordinate": np.arange(len(z)), "z": z, "n": n})


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

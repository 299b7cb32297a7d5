"""Deterministic random values for generating sample data."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    md5,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate random values that depend only on a seed, the row key and the name of the draw.

    Unlike ``rand(seed)``, the values do not depend on partitioning, so task retries and different cluster sizes
    produce the same rows. Draws with different names are independent.
    """

    seed: int
    key: Column

    def _hash(self, name: str) -> Column:
        return xxhash64(lit(f"{self.seed}:{name}"), self.key)

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return shiftrightunsigned(self._hash(name), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def nearest_whole(self, name: str, low: int, high: int) -> Column:
        """Round a uniform draw from ``low`` to ``high`` to the nearest integer. Both endpoints have half weight."""
        return rint(self.uniform(name) * (high - low)).cast("bigint") + low

    def hex_digits(self, name: str) -> Column:
        """Return a string of 32 lowercase hexadecimal digits."""
        return md5(self._hash(name).cast("string"))

    def choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a label using the given probabilities, which must sum to 1."""
        draw = self.uniform(name)
        *labels, last_label = probabilities
        cases = [
            when(draw < cutoff, label)
            for label, cutoff in zip(labels, accumulate(probabilities.values()))
        ]
        return coalesce(*cases, lit(last_label))

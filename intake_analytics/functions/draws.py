"""Deterministic pseudorandom values derived from a seed and a row's key.

``rand(seed)`` depends on partitioning and row order. Hashing the row's key gives the same value on
any cluster and across task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

DEFAULT_SEED = 42


def to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash onto [0, 1), preserving order."""
    return shiftright(hash_value, 11) / 2.0**53 + 0.5


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator for rows identified by ``keys``; each salt is an independent stream."""

    seed: int
    keys: Sequence[str]

    def ticket(self, salt: str) -> Column:
        """Hash the seed, salt and keys to a uniformly distributed 64-bit integer."""
        # xxhash64 skips nulls, so include null flags to distinguish their positions.
        null_flags = [isnull(key) for key in self.keys]
        return xxhash64(lit(f"{self.seed}/{salt}"), *self.keys, *null_flags)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        return to_unit_interval(self.ticket(salt)) * (high - low) + low

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return pmod(self.ticket(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a label according to the given probabilities."""
        sample = self.uniform(salt)
        *labels, last_label = probabilities
        bounds = accumulate(probabilities.values())
        cases = [when(sample < bound, label) for label, bound in zip(labels, bounds)]
        return coalesce(*cases, lit(last_label))

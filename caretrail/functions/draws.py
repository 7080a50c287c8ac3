"""Deterministic random sampling as column expressions.

Spark's `rand(seed)` depends on how rows are partitioned. Here each sample is a hash of the seed, the
row key and the sample name, so it is reproducible across clusters and task retries.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    cos,
    get,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

_UNIFORM_BITS = 52
# The rejection rate is at most 5%, and remaining attempts are skipped once a sample is accepted.
_GAMMA_ATTEMPTS = 20


def map_category(category: Column, mapping: Mapping[str, Any], default: str) -> Column:
    """Map a category to a literal or expression. Unmapped categories use the entry for `default`."""
    result = lit(mapping[default])
    for name, value in mapping.items():
        if name != default:
            result = when(category == name, lit(value)).otherwise(result)
    return result


def poisson(uniform: Column, mean: float) -> Column:
    """Convert a uniform sample to a Poisson count by inverse transform sampling."""
    # Truncate the PMF once probabilities drop below the resolution of the uniform sample.
    pmf = [math.exp(-mean)]
    while len(pmf) <= mean or pmf[-1] > 2.0**-_UNIFORM_BITS:
        pmf.append(pmf[-1] * mean / len(pmf))
    return size(F.filter(lit(np.cumsum(pmf)), lambda cdf: cdf <= uniform))


@dataclass(frozen=True)
class RowRandom:
    """Deterministic per-row random generator. Samples with different names are independent."""

    row_seed: Column

    def uniform(
        self, name: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Sample uniformly from the open interval (`low`, `high`)."""
        bits = shiftrightunsigned(self._hash(name), 64 - _UNIFORM_BITS)
        return (bits + 0.5) * ((high - low) * 2.0**-_UNIFORM_BITS) + low

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`, inclusive."""
        return (pmod(self._hash(name), high - low + 1) + low).cast("int")

    def one_of(self, name: str, values: Sequence[Any]) -> Column:
        return get(lit(list(values)), self.integer(name, 0, len(values) - 1))

    def weighted(self, name: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key with probability equal to its weight. Weights must be multiples of 0.01 that sum to 1."""
        percentages = {value: round(weight * 100) for value, weight in weights.items()}
        if sum(percentages.values()) != 100:
            raise ValueError(
                f"the weights for {name} aren't hundredths that add up to 1"
            )
        population = concat(
            *(array_repeat(lit(value), count) for value, count in percentages.items())
        )
        return get(population, self.integer(name, 0, 99))

    def normal(self, name: str, mean: float = 0.0, stddev: float = 1.0) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{name}.radius")))
        return (
            radius * cos(self.uniform(f"{name}.angle", high=math.tau)) * stddev + mean
        )

    def gamma(self, name: str, shape: float, scale: float) -> Column:
        """Sample from a gamma distribution by rejection sampling (Marsaglia and Tsang, 2000). Requires `shape` >= 1."""
        shifted_shape = shape - 1 / 3

        def try_sample(acc: Column, attempt: Column) -> Column:
            rng = RowRandom(xxhash64(self._hash(name), attempt))
            normal = rng.normal("proposal")
            candidate = F.pow(1 + normal / math.sqrt(9 * shifted_shape), 3)
            log_threshold = normal**2 / 2 + shifted_shape * (
                1 - candidate + log(candidate)
            )
            return coalesce(
                acc, when(log(rng.uniform("verdict")) < log_threshold, candidate)
            )

        attempts = sequence(lit(1), lit(_GAMMA_ATTEMPTS))
        return aggregate(attempts, lit(None).cast("double"), try_sample) * (
            shifted_shape * scale
        )

    def _hash(self, name: str) -> Column:
        return xxhash64(self.row_seed, lit(zlib.crc32(name.encode())))

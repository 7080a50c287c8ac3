"""Solve large sparse linear systems x = b + Px with restarted GMRES (Saad and Schultz, 1986).

Vectors are stored in DataFrame columns, with one row per equation. Each iteration runs one distributed
matrix-vector product and collects only a few dozen dot products to the driver, regardless of system size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode,
    lit,
    sequence,
    size,
    struct,
    zip_with,
)

from caretrail.sources.scratch import IterationCheckpointer

_MAX_CYCLE_LENGTH = 40
# Single-pass Gram-Schmidt keeps the basis orthogonal until the residual has shrunk by about this factor.
_CYCLE_RESIDUAL_REDUCTION = 1e-8


class ConvergenceError(ArithmeticError):
    """Raised when the solver fails to converge to the requested tolerance."""


@dataclass(frozen=True)
class SolverProgress:
    """Convergence metrics for one unknown. `products` holds its latest vector's dot products with the basis, then itself."""

    largest_value: float
    largest_entry: float
    products: np.ndarray


class _ArnoldiCycle:
    """One Arnoldi cycle for an unknown whose array column holds the estimate, the basis and the latest vector."""

    def __init__(self, name: str, residual: SolverProgress, tolerance: float):
        self._name = name
        self._start = self._length = float(np.sqrt(residual.products[0]))
        self._goal = max(tolerance / 2, _CYCLE_RESIDUAL_REDUCTION * self._start)
        self._hessenberg = np.zeros((_MAX_CYCLE_LENGTH + 1, _MAX_CYCLE_LENGTH))
        self._overlaps = self._correction = np.zeros(0)
        self.is_done = residual.largest_entry <= tolerance

    def orthonormalized(self) -> Column:
        """Return the array column with its latest vector orthonormalized against the basis."""
        weights = (
            np.zeros(1)
            if self.is_done
            else np.array([0, *-self._overlaps, 1]) / self._length
        )
        return array_append(
            F.slice(self._name, 1, size(self._name) - 1), self._combination(weights)
        )

    def absorb(self, dot_products: np.ndarray) -> None:
        """Extend the Hessenberg matrix for P times the latest basis vector and solve for the least-squares correction."""
        if self.is_done:
            return
        self._overlaps, basis_size = dot_products[:-1], len(dot_products) - 1
        self._length = float(
            np.sqrt(max(dot_products[-1] - self._overlaps @ self._overlaps, 0))
        )
        self._hessenberg[: basis_size + 1, basis_size - 1] = [
            *self._overlaps,
            self._length,
        ]
        matrix = (
            np.eye(basis_size + 1, basis_size)
            - self._hessenberg[: basis_size + 1, :basis_size]
        )
        rhs = self._start * np.eye(basis_size + 1)[0]
        self._correction = np.linalg.lstsq(matrix, rhs, rcond=None)[0]
        is_breakdown = self._length <= 1e-6 * np.sqrt(dot_products[-1])
        has_converged = np.linalg.norm(rhs - matrix @ self._correction) <= self._goal
        self.is_done = has_converged or is_breakdown or basis_size == _MAX_CYCLE_LENGTH

    def improved(self) -> Column:
        return array(self._combination(np.array([1, *self._correction])))

    def _combination(self, weights: np.ndarray) -> Column:
        terms = zip_with(
            F.slice(self._name, 1, len(weights)),
            lit(weights.astype(float)),
            lambda a, b: a * b,
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)


def solve_fixed_point(
    equations: DataFrame,
    key: str,
    unknowns: Sequence[str],
    apply_operator: Callable[[DataFrame, bool], DataFrame],
    get_tolerance: Callable[[dict[str, SolverProgress], str], float],
    max_rounds: int,
) -> DataFrame:
    """Solve for `unknowns` and add them to `equations` (one row per `key`). All share P, and each has its own b.

    `apply_operator(values, with_constants)` maps a DataFrame of the key and unknowns to b + Px, or to Px alone.
    The solver stops when each unknown's maximum absolute residual is within the limit from `get_tolerance`.
    """
    checkpoint = IterationCheckpointer()
    rounds = iter(range(max_rounds))

    def append_next_vector(
        state: DataFrame, with_constants: bool
    ) -> tuple[DataFrame, dict[str, SolverProgress]]:
        """Append the estimate's residual if `with_constants` is set, otherwise P times the latest vector."""
        if next(rounds, None) is None:
            raise ConvergenceError(f"no solution within {max_rounds} rounds")
        latest_vectors = state.select(
            key, *(element_at(name, -1).alias(name) for name in unknowns)
        )
        transformed = apply_operator(latest_vectors, with_constants).select(
            key, struct(*unknowns).alias("image")
        )
        new_vectors = {
            name: col("image")[name] - (col(name)[0] if with_constants else 0)
            for name in unknowns
        }
        extended = state.join(transformed, key).withColumns(
            {name: array_append(name, new_vectors[name]) for name in new_vectors}
        )
        state = checkpoint(extended.drop("image"))
        return state, _measure_progress(state, unknowns)

    state = equations.withColumns(dict.fromkeys(unknowns, array(lit(0.0))))
    prev_squared_norms = dict.fromkeys(unknowns, np.inf)
    while True:
        state, progress = append_next_vector(state, with_constants=True)
        cycles = {
            name: _ArnoldiCycle(name, progress[name], get_tolerance(progress, name))
            for name in progress
        }
        unconverged = [name for name, cycle in cycles.items() if not cycle.is_done]
        if not unconverged:
            return state.withColumns({name: col(name)[0] for name in unknowns})
        if all(
            progress[name].products[0] >= prev_squared_norms[name]
            for name in unconverged
        ):
            raise ConvergenceError(
                f"the residual of {unconverged[0]} stays at {progress[unconverged[0]].largest_entry:.3g}"
            )
        prev_squared_norms = {name: progress[name].products[0] for name in unknowns}
        while not all(cycle.is_done for cycle in cycles.values()):
            state = state.withColumns(
                {name: cycle.orthonormalized() for name, cycle in cycles.items()}
            )
            state, progress = append_next_vector(state, with_constants=False)
            for name, cycle in cycles.items():
                cycle.absorb(progress[name].products)
        state = state.withColumns(
            {name: cycle.improved() for name, cycle in cycles.items()}
        )


def _measure_progress(
    state: DataFrame, unknowns: Sequence[str]
) -> dict[str, SolverProgress]:
    """Collect convergence metrics for each unknown. Return an empty dict if there are no equations."""

    def aggregate_metrics(name: str) -> Column:
        entry = col(name)[col("vector")]
        return struct(
            F.max(F.abs(entry)).alias("largest"),
            F.sum(entry * element_at(name, -1)).alias("product"),
        )

    vectors = state.withColumn(
        "vector", explode(sequence(lit(0), size(unknowns[0]) - 1))
    )
    rows = sorted(
        vectors.groupBy("vector")
        .agg(*(aggregate_metrics(name).alias(name) for name in unknowns))
        .collect()
    )
    return {
        name: SolverProgress(
            rows[0][name].largest,
            rows[-1][name].largest,
            np.array([row[name].product for row in rows[1:]]),
        )
        for name in unknowns
        if rows
    }

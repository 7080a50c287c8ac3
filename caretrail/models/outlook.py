"""Estimate outcomes per diagnosis by modelling diagnosis transitions as an absorbing Markov chain.

The unknowns satisfy x = b + Px, with one equation per diagnosis. Diagnoses are free text with unbounded
cardinality, so they stay distributed throughout. Chains of single-successor codes, which account for
most free-text values, are contracted first. The system is then solved with GMRES.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from caretrail.models.krylov import SolverProgress, solve_fixed_point
from caretrail.operators.history import next_non_null
from caretrail.operators.pathways import encounter_window
from caretrail.operators.skew import find_hot_keys, skew_aware_join
from caretrail.sources.scratch import IterationCheckpointer

_UNKNOWNS = ("further", "death")
# Running several sweeps per solver round gives the same solution in far fewer rounds.
_SWEEPS_PER_ROUND = 4
# Approximately the smallest relative residual that double precision can resolve.
_ROUNDING_TOLERANCE = 1e-14


def care_path_outlook(
    encounters: DataFrame, tolerance: float = 1e-9, max_rounds: int = 500
) -> DataFrame:
    """Compute the expected number of further encounters and the probability that care ends in death, per diagnosis.

    Results are accurate to `tolerance` or the limit of double precision. Raises `ConvergenceError` otherwise.
    """
    moves = _contract_chains(_build_transitions(encounters))
    code_counts = moves.groupBy("code").agg(F.sum("encounters").alias("encounters"))

    def get_residual_tolerance(progress: dict[str, SolverProgress], name: str) -> float:
        # Residual error accumulates at most once per future encounter.
        return max(
            tolerance / (2 + progress["further"].largest_value),
            _ROUNDING_TOLERANCE * progress[name].largest_value,
        )

    apply_operator = partial(_run_sweeps, moves, find_hot_keys(moves, "next_code"))
    return solve_fixed_point(
        code_counts,
        "code",
        _UNKNOWNS,
        apply_operator,
        get_residual_tolerance,
        max_rounds,
    ).select(
        col("code").alias("primary_diagnosis_code"),
        "encounters",
        greatest("further", lit(0.0)).alias("expected_further_encounters"),
        least(greatest("death", lit(0.0)), lit(1.0)).alias("death_probability"),
    )


def _build_transitions(encounters: DataFrame) -> DataFrame:
    """Aggregate transition counts by `code` and `next_code`, which is null where care ends.

    `encounters` is the row count for the pair. `steps` (further encounters) and `deaths` supply the
    constant terms b, and `moves` (transitions to the next code) supplies the weights in P.
    """
    died = col("discharge_disposition") == "death"
    history = encounter_window(encounters).annotate(
        next_code=next_non_null(col("primary_diagnosis_code"))
    )
    transition_count = count("next_code").cast("double")
    return (
        history.rows.withColumn("next_code", when(~died, col("next_code")))
        .groupBy(col("primary_diagnosis_code").alias("code"), "next_code")
        .agg(
            count("*").alias("encounters"),
            transition_count.alias("moves"),
            transition_count.alias("steps"),
            count_if(died).cast("double").alias("deaths"),
        )
    )


def _run_sweeps(
    moves: DataFrame, hot: list, values: DataFrame, with_constants: bool
) -> DataFrame:
    """Run `_SWEEPS_PER_ROUND` fixed-point iterations of x = b + Px, omitting b unless `with_constants` is set."""
    constants = (
        {"further": col("steps"), "death": col("deaths")} if with_constants else {}
    )
    weighted_means = [
        (
            F.sum(col("moves") * zeroifnull(name) + constants.get(name, 0))
            / F.sum("encounters")
        ).alias(name)
        for name in _UNKNOWNS
    ]
    for _ in range(_SWEEPS_PER_ROUND):
        successor_values = values.withColumnRenamed("code", "next_code")
        values = (
            skew_aware_join(moves, successor_values, "next_code", "left", hot=hot)
            .groupBy("code")
            .agg(*weighted_means)
        )
    return values


def _contract_chains(moves: DataFrame) -> DataFrame:
    """Contract chains by substituting each single-successor code's equation into its predecessors.

    Each pass halves the chain length (pointer jumping) without changing the solution or adding terms.
    """
    checkpoint = IterationCheckpointer()
    moves, weight = checkpoint(moves), col("moves")
    for _ in range(moves.count().bit_length()):
        joined = skew_aware_join(moves, _find_chain_links(moves), "next_code", "left")
        if joined.where(col("via").isNotNull()).isEmpty():
            break
        substituted = joined.select(
            "code",
            coalesce("via.to", "next_code").alias("next_code"),
            "encounters",
            coalesce(weight * col("via.moves"), weight).alias("moves"),
            *(
                (col(name) + weight * zeroifnull(f"via.{name}")).alias(name)
                for name in ("steps", "deaths")
            ),
        )
        moves = checkpoint(substituted)
    return moves


def _find_chain_links(moves: DataFrame) -> DataFrame:
    """Return single-successor codes, excluding self-loops, as `next_code` with their equation terms in `via`."""
    per_encounter = (
        (F.sum(name) / F.sum("encounters")).alias(name)
        for name in ("moves", "steps", "deaths")
    )
    return (
        moves.groupBy("code")
        .agg(
            F.min("next_code").alias("first"),
            struct(F.max("next_code").alias("to"), *per_encounter).alias("via"),
        )
        .where((col("first") == col("via.to")) & (col("first") != col("code")))
        .select(col("code").alias("next_code"), "via")
    )

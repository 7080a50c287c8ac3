"""Compute patient-level co-occurrence counts and lift for pairs of diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from caretrail.operators.skew import skew_aware_join, get_shuffle_partitions
from caretrail.sources.scratch import materialize

# Chunk size for splitting one patient's codes across tasks during pair generation.
_CODES_PER_TASK = 64


def diagnosis_comorbidity(encounters: DataFrame, min_patients: int = 5) -> DataFrame:
    """Return each pair of diagnosis codes shared by at least `min_patients` patients, with its `lift`.

    A placeholder id has nearly every code, so it would generate far more pairs than all real patients. Any pair
    that meets the threshold must also occur outside the `min_patients - 1` patients with the most codes, so
    those top patients are excluded from pair generation and only counted toward pairs that others generate.
    """
    patient_codes = materialize(
        encounters.select(
            "patient_id", col("primary_diagnosis_code").alias("code")
        ).distinct()
    )
    patients = patient_codes.groupBy("patient_id").count()
    top_patient_ids = [
        row.patient_id
        for row in patients.orderBy(desc("count"), "patient_id").take(min_patients - 1)
    ]
    is_top_patient = col("patient_id").isin(top_patient_ids)
    frequent_codes = materialize(
        patient_codes.groupBy("code")
        .agg(
            count("*").alias("patients"),
            collect_list(when(is_top_patient, col("patient_id"))).alias("widest"),
        )
        .where(col("patients") >= min_patients)
    )
    pairs = materialize(
        _count_code_pairs(
            skew_aware_join(
                patient_codes.where(~is_top_patient),
                frequent_codes.select("code"),
                "code",
                "left_semi",
            )
        )
    )
    enriched_pairs = pairs
    for side in "ab":
        code_stats = frequent_codes.toDF(
            *(f"{name}_{side}" for name in frequent_codes.columns)
        )
        enriched_pairs = skew_aware_join(
            enriched_pairs, code_stats, f"code_{side}", skewed_like=pairs
        )

    patients_both = col("count") + size(array_intersect("widest_a", "widest_b"))
    lift = (
        patients_both
        * float(patients.count())
        / (col("patients_a").cast("double") * col("patients_b"))
    )
    return enriched_pairs.where(patients_both >= min_patients).select(
        "code_a",
        "code_b",
        "patients_a",
        "patients_b",
        patients_both.alias("patients_both"),
        lift.alias("lift"),
    )


def _count_code_pairs(patient_codes: DataFrame) -> DataFrame:
    """Count the patients for each pair of codes, where `code_a` < `code_b`."""
    chunk_start = col("first")
    position = col("first") + col("offset")
    num_codes = size("codes")
    return (
        patient_codes.groupBy("patient_id")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .where(num_codes > 1)
        .withColumn(
            "first", explode(sequence(lit(1), num_codes - 1, lit(_CODES_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(patient_codes), "patient_id", chunk_start)
        .select(
            "codes",
            chunk_start,
            posexplode(F.slice("codes", chunk_start, _CODES_PER_TASK)).alias(
                "offset", "code_a"
            ),
        )
        .select(
            "code_a", explode(F.slice("codes", position + 1, num_codes)).alias("code_b")
        )
        .groupBy("code_a", "code_b")
        .count()
    )

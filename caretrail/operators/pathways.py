"""Patient transitions and frequent care pathways between service lines."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    struct,
)

from caretrail.operators.history import SkewAwareWindow, count_before, next_non_null
from caretrail.operators.mart import with_dates
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.scratch import materialize


def encounter_window(encounters: DataFrame) -> SkewAwareWindow:
    """Return a window over encounters, partitioned by patient and ordered by admission time, then id."""
    return SkewAwareWindow.of(
        encounters, ["patient_id"], ["admit_datetime", "encounter_id"]
    )


def care_transitions(encounters: DataFrame) -> DataFrame:
    """Compute the frequency and mean gap of consecutive encounters for each pair of service lines."""
    window = encounter_window(with_dates(encounters)).annotate(
        to_service_line=next_non_null(col("service_line")),
        next_admit_date=next_non_null(col("admit_date")),
    )
    transitions = (
        window.rows.where(col("to_service_line").isNotNull())
        .groupBy(col("service_line").alias("from_service_line"), "to_service_line")
        .agg(
            count("*").alias("transitions"),
            count_distinct("patient_id").alias("patients"),
            avg(datediff("next_admit_date", "discharge_date")).alias("mean_gap_days"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_service_line")
    )
    return transitions.select(
        "from_service_line",
        "to_service_line",
        "transitions",
        "patients",
        share.alias("share"),
        "mean_gap_days",
    )


def care_pathways(encounters: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find the three-step service line sequences followed by at least `min_support` of all patients.

    The three encounters need not be consecutive. A patient matches (a, b, c) if and only if their first b
    after their first a precedes their last c. A history of any length is therefore matched against one
    (first, last) span per frequent service line, and each sequence is emitted only once per patient.
    """
    window = encounter_window(encounters).annotate(position=count_before())
    visits = materialize(window.rows.select("patient_id", "service_line", "position"))
    num_patients = visits.where(col("position") == 0).count()
    is_frequent = col("count") >= math.ceil(Fraction(str(min_support)) * num_patients)

    spans = visits.groupBy("patient_id", "service_line").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    # Apriori pruning: a sequence cannot be more frequent than any of its service lines.
    frequent_lines = materialize(
        spans.groupBy("service_line").count().where(is_frequent).select("service_line")
    )
    patient_spans = materialize(
        skew_aware_join(
            spans, frequent_lines, "service_line", "left_semi", skewed_like=visits
        )
        .groupBy("patient_id")
        .agg(collect_list(struct("service_line", "first", "last")).alias("spans"))
        .where(array_max("spans.last") >= 2)
    )

    lines_before = F.filter(
        "spans", lambda span: span["first"] < col("position")
    ).service_line
    lines_after = F.filter(
        "spans", lambda span: span["last"] > col("position")
    ).service_line
    prefixes = (
        skew_aware_join(
            skew_aware_join(visits, frequent_lines, "service_line", "left_semi"),
            patient_spans,
            "patient_id",
            skewed_like=visits,
        )
        .select(
            "patient_id",
            explode(lines_before).alias("step_1"),
            "service_line",
            "position",
        )
        .groupBy("patient_id", "step_1", col("service_line").alias("step_2"))
        .agg(F.min("position").alias("position"))
    )
    return (
        prefixes.join(patient_spans, "patient_id")
        .select("step_1", "step_2", explode(lines_after).alias("step_3"))
        .groupBy("step_1", "step_2", "step_3")
        .count()
        .where(is_frequent)
        .withColumn("support", col("count") / num_patients)
        .withColumnRenamed("count", "patients")
    )

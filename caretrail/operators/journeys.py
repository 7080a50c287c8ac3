"""Patient journey analytics: timelines, continuous stays, care episodes and time to diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from caretrail.functions.times import truncate_to_day, hours
from caretrail.operators.history import (
    SkewAwareWindow,
    count_before,
    max_before,
    previous_non_null,
)
from caretrail.operators.mart import with_claim_totals, with_dates
from caretrail.operators.skew import skew_aware_join

# Sort order for events with the same timestamp.
EVENT_TYPES = ("admit", "lab", "discharge")


def _event_struct(
    event_type: str, time_col: str, id_col: str, detail_col: str
) -> Column:
    return struct(
        col(time_col).alias("event_time"),
        lit(EVENT_TYPES.index(event_type)).alias("type_no"),
        col(id_col).alias("event_id"),
        col(detail_col).alias("detail"),
    )


def patient_timeline(encounters: DataFrame, lab_orders: DataFrame) -> DataFrame:
    """Return each patient's admissions, lab orders and discharges, numbered chronologically from 1."""
    admission = _event_struct(
        "admit", "admit_datetime", "encounter_id", "encounter_type"
    )
    discharge = _event_struct(
        "discharge", "discharge_datetime", "encounter_id", "discharge_disposition"
    )
    lab = _event_struct("lab", "order_datetime", "lab_order_id", "lab_test")
    events = encounters.select(
        "patient_id", "encounter_id", inline(array(admission, discharge))
    ).unionByName(lab_orders.select("patient_id", "encounter_id", inline(array(lab))))
    window = SkewAwareWindow.of(
        events, ["patient_id"], ["event_time", "type_no", "event_id"]
    )
    return window.annotate(events_before=count_before()).rows.select(
        "patient_id",
        (col("events_before") + 1).alias("event_no"),
        "event_time",
        get(lit(list(EVENT_TYPES)), "type_no").alias("event_type"),
        "event_id",
        "encounter_id",
        "detail",
    )


def time_to_diagnosis(encounters: DataFrame) -> DataFrame:
    """Compute the days from a patient's first outpatient visit to each diagnosis's first encounter at or after it.

    The sources have no appointment or diagnosis dates, so admission dates are used as a proxy for both.
    """
    first_visits = (
        encounters.where(col("encounter_type") == "outpatient")
        .groupBy("patient_id")
        .agg(F.min("admit_datetime").alias("first_visit"))
    )
    return (
        skew_aware_join(encounters, first_visits, "patient_id")
        .where(col("admit_datetime") >= col("first_visit"))
        .groupBy("patient_id", "primary_diagnosis_code")
        .agg(
            truncate_to_day(F.min("first_visit")).alias("first_visit_date"),
            truncate_to_day(F.min("admit_datetime")).alias("diagnosis_date"),
        )
        .withColumn("days_to_diagnosis", datediff("diagnosis_date", "first_visit_date"))
    )


def merge_continuous_stays(encounters: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Merge emergency and inpatient encounters that overlap or are within `max_gap_hours` into hospital stays."""
    admit_time = col("admit_datetime")
    hospital_encounters = encounters.where(
        col("encounter_type").isin("emergency", "inpatient")
    ).withColumn("ended", greatest(admit_time, "discharge_datetime"))
    is_continuation = admit_time <= col("latest_end") + hours(max_gap_hours)
    new_stay_id = when(is_continuation, None).otherwise(col("encounter_id"))
    window = (
        SkewAwareWindow.of(
            hospital_encounters, ["patient_id"], ["admit_datetime", "encounter_id"]
        )
        .annotate(latest_end=max_before(col("ended")))
        .annotate(open_stay=previous_non_null(new_stay_id))
    )
    return window.rows.groupBy(
        coalesce(new_stay_id, "open_stay").alias("first_encounter_id"), "patient_id"
    ).agg(
        F.min(admit_time).alias("stay_start"),
        F.max("ended").alias("stay_end"),
        count("*").alias("encounters"),
        count_if(col("encounter_type") == "inpatient").alias("inpatient_encounters"),
    )


def build_care_episodes(
    encounters: DataFrame, claims: DataFrame, episode_days: int = 30
) -> DataFrame:
    """Group each patient's encounters into episodes, with an encounter count and total cost for each.

    An episode lasts until `episode_days` after its first encounter ends; later encounters are included
    but don't extend it. Each episode's start depends on the previous one's end, so a patient's history
    is processed sequentially. It is first aggregated to one row per day, which bounds the array size by
    the number of calendar days, regardless of how many encounters the patient has.
    """
    candidate_end_date = date_add(
        greatest("admit_date", "discharge_date"), episode_days
    )
    daily_totals = (
        with_claim_totals(with_dates(encounters), claims)
        .groupBy("patient_id", "admit_date")
        .agg(
            F.min("encounter_id").alias("first_id"),
            min_by(candidate_end_date, "encounter_id").alias("end_date"),
            count("*").alias("encounters"),
            F.sum("cost").alias("cost"),
        )
    )
    day_struct = struct("admit_date", "first_id", "end_date", "encounters", "cost")
    days_by_patient = daily_totals.groupBy("patient_id").agg(
        sort_array(collect_list(day_struct)).alias("days")
    )

    def merge_day(episodes: Column, next_day: Column) -> Column:
        current = try_element_at(episodes, lit(-1))
        merged = current.withField(
            "encounters", current.encounters + next_day.encounters
        ).withField("cost", current.cost + next_day.cost)
        closed_episodes = F.slice(episodes, 1, size(episodes) - 1)
        return when(
            next_day.admit_date <= current.end_date,
            array_append(closed_episodes, merged),
        ).otherwise(array_append(episodes, next_day))

    empty_episodes = array().cast(
        days_by_patient.schema["days"].dataType.simpleString()
    )
    return days_by_patient.select(
        "patient_id", inline(aggregate("days", empty_episodes, merge_day))
    ).select(
        col("first_id").alias("index_encounter_id"),
        "patient_id",
        col("admit_date").alias("start_date"),
        "end_date",
        "encounters",
        col("cost").cast("double").alias("total_cost"),
    )

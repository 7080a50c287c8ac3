"""Return-visit metrics: emergency-to-inpatient conversions, readmissions and time to return.

The next matching encounter is found in a single ordered pass over each patient's history, which
avoids a self-join on encounters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from caretrail.functions.exact import flag, rate
from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.functions.times import truncate_to_day, hours, format_month
from caretrail.operators.history import SkewAwareWindow, next_non_null
from caretrail.operators.mart import with_dates, with_next_encounter
from caretrail.operators.skew import hint_build_side

_HOME_DISPOSITIONS = ("home", "home_health")
_READMISSION_EXCLUDED_DISPOSITIONS = ("death", "transfer")


def emergency_to_inpatient(encounters: DataFrame, within_hours: int = 24) -> DataFrame:
    """Match each emergency visit to the first inpatient stay starting during it or up to `within_hours` after."""
    is_stay = col("is_stay")
    acute_encounters = encounters.where(
        col("encounter_type").isin("emergency", "inpatient")
    ).withColumn("is_stay", col("encounter_type") == "inpatient")
    history = SkewAwareWindow.of(
        acute_encounters, ["patient_id"], ["admit_datetime", "is_stay", "encounter_id"]
    ).annotate(
        next_stay=next_non_null(when(is_stay, struct("encounter_id", "admit_datetime")))
    )
    is_converted = col("next_stay.admit_datetime") <= col("discharge_datetime") + hours(
        within_hours
    )
    return history.rows.where(~is_stay).select(
        "encounter_id",
        "patient_id",
        "admit_datetime",
        "discharge_datetime",
        when(is_converted, col("next_stay.encounter_id")).alias(
            "inpatient_encounter_id"
        ),
        when(is_converted, col("next_stay.admit_datetime")).alias(
            "inpatient_admit_datetime"
        ),
        flag(is_converted).alias("converted_flag"),
    )


def emergency_conversion_monthly(
    encounters: DataFrame, patients: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Compute the emergency-to-inpatient conversion rate of registered patients by month and risk segment."""
    per_patient = (
        emergency_to_inpatient(encounters, within_hours)
        .groupBy("patient_id", format_month(col("admit_datetime")).alias("year_month"))
        .agg(count("*").alias("visits"), F.sum("converted_flag").alias("converted"))
    )
    return (
        per_patient.join(hint_build_side(patients), "patient_id")
        .groupBy("year_month", "risk_segment")
        .agg(
            F.sum("visits").alias("emergency_visits"),
            F.sum("converted").alias("converted_visits"),
        )
        .withColumn(
            "conversion_rate", rate(col("converted_visits"), col("emergency_visits"))
        )
    )


def inpatient_readmissions(
    encounters: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Flag inpatient-to-inpatient readmissions (the stricter hospital measure), ignoring other encounter types.

    Stays ending in death or transfer can be readmissions but not index stays. Each stay produces two
    events: one at admission, and a lookup event at the start of its readmission window.
    """
    is_stay = col("is_stay")
    window_start = date_add("discharge_date", rules.min_gap_days).cast("timestamp_ntz")
    event_structs = array(
        struct(window_start.alias("moment"), lit(False).alias("is_stay")),
        struct(col("admit_datetime").alias("moment"), lit(True).alias("is_stay")),
    )
    events = with_dates(encounters.where(col("encounter_type") == "inpatient")).select(
        "*", inline(event_structs)
    )
    history = SkewAwareWindow.of(
        events, ["patient_id"], ["moment", "is_stay", "encounter_id"]
    ).annotate(next_stay=next_non_null(when(is_stay, struct("moment", "encounter_id"))))
    # If a stay's discharge precedes its admission, its lookup event can match the stay itself. The next stay
    # after its admission event is then the correct match, and is otherwise never earlier than the correct match.
    is_readmission = (
        col("next_stay.encounter_id") != col("encounter_id")
    ) & rules.is_readmission(
        col("discharge_date"), truncate_to_day(col("next_stay.moment"))
    )
    group_columns = ("encounter_id", "patient_id", "service_line", "discharge_date")
    return (
        history.rows.where(
            ~col("discharge_disposition").isin(*_READMISSION_EXCLUDED_DISPOSITIONS)
        )
        .groupBy(*group_columns)
        .agg(F.min(when(is_readmission, col("next_stay"))).alias("readmission"))
        .select(
            *group_columns,
            col("readmission.encounter_id").alias("readmission_encounter_id"),
            datediff(
                truncate_to_day(col("readmission.moment")), "discharge_date"
            ).alias("days_to_readmission"),
            flag(col("readmission").isNotNull()).alias("readmitted_30d"),
        )
    )


def _with_next_admission(
    encounters: DataFrame, index_type: str, next_type: str
) -> DataFrame:
    """Return `index_type` encounters discharged home, with the time of the next `next_type` admission.

    `next_admission` is strictly after the index encounter's admission and discharge, or null.
    """
    encounter_type = col("encounter_type")
    is_index_event = col("is_question")
    is_home_discharge = (encounter_type == index_type) & col(
        "discharge_disposition"
    ).isin(*_HOME_DISPOSITIONS)
    index_events = encounters.where(is_home_discharge).withColumns(
        {
            "moment": greatest("admit_datetime", "discharge_datetime"),
            "is_question": lit(True),
        }
    )
    admissions = encounters.where(encounter_type == next_type).withColumns(
        {"moment": col("admit_datetime"), "is_question": lit(False)}
    )
    history = SkewAwareWindow.of(
        index_events.unionByName(admissions),
        ["patient_id"],
        ["moment", "is_question", "encounter_id"],
    )
    return history.annotate(
        next_admission=next_non_null(when(~is_index_event, col("moment")))
    ).rows.where(is_index_event)


def _max_admit_time(encounters: DataFrame) -> Column:
    return encounters.agg(F.max("admit_datetime")).scalar()


def emergency_revisits(encounters: DataFrame, within_hours: int = 72) -> DataFrame:
    """Compute the monthly revisit rate for emergency visits discharged home.

    Visits whose revisit window extends past the latest admission in the data are excluded, as a revisit may still occur.
    """
    window_end = col("moment") + hours(within_hours)
    has_revisit = col("next_admission") <= window_end
    return (
        _with_next_admission(encounters, "emergency", "emergency")
        .where(window_end <= _max_admit_time(encounters))
        .groupBy(format_month(col("admit_datetime")).alias("year_month"))
        .agg(count("*").alias("visits"), count_if(has_revisit).alias("revisits"))
        .withColumn("revisit_rate", rate(col("revisits"), col("visits")))
    )


def post_discharge_followup(encounters: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute the outpatient follow-up rate per service line for inpatients discharged home.

    Discharges whose follow-up window (in calendar days) extends past the latest admit date in the data are excluded.
    """
    wait_days = datediff(
        truncate_to_day(col("next_admission")), truncate_to_day(col("moment"))
    )
    timely_wait_days = when(wait_days <= within_days, wait_days)
    return (
        _with_next_admission(encounters, "inpatient", "outpatient")
        .where(
            date_add(truncate_to_day(col("moment")), within_days)
            <= truncate_to_day(_max_admit_time(encounters))
        )
        .groupBy("service_line")
        .agg(
            count("*").alias("discharges"),
            count(timely_wait_days).alias("followed_up"),
            rate(count(timely_wait_days), count("*")).alias("followup_rate"),
            avg(timely_wait_days).alias("mean_wait_days"),
        )
    )


def readmission_by_lab_burden(
    encounters: DataFrame, lab_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the readmission rate by encounter type and number of abnormal lab results in the encounter."""
    abnormal_count = col("abnormal")
    lab_counts = lab_orders.groupBy("encounter_id").agg(
        count_if(rules.is_abnormal(col("result_status"))).alias("abnormal")
    )
    lab_burden = (
        when(abnormal_count.isNull(), "no_labs")
        .when(abnormal_count >= 3, "3+")
        .otherwise(abnormal_count.cast("string"))
    )
    return (
        with_next_encounter(with_dates(encounters), rules)
        .join(hint_build_side(lab_counts), "encounter_id", "left")
        .groupBy("encounter_type", lab_burden.alias("lab_burden"))
        .agg(
            count("*").alias("encounters"),
            F.sum("readmitted_30d").alias("readmissions_30d"),
        )
        .withColumn(
            "readmission_rate", rate(col("readmissions_30d"), col("encounters"))
        )
    )


def readmission_observed_expected(
    encounters: DataFrame, patients: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compare observed and expected readmissions per service line, adjusting for risk segment and encounter type."""
    stratified_counts = (
        with_next_encounter(with_dates(encounters), rules)
        .groupBy("patient_id", "encounter_type", "service_line")
        .agg(count("*").alias("encounters"), F.sum("readmitted_30d").alias("observed"))
        .join(hint_build_side(patients), "patient_id")
        .groupBy("risk_segment", "encounter_type", "service_line")
        .agg(
            F.sum("encounters").alias("encounters"), F.sum("observed").alias("observed")
        )
    )
    stratum_window = Window.partitionBy("risk_segment", "encounter_type")
    stratum_rate = F.sum("observed").over(stratum_window) / F.sum("encounters").over(
        stratum_window
    )
    return (
        stratified_counts.withColumn("expected", col("encounters") * stratum_rate)
        .groupBy("service_line")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("encounters", "observed", "expected")
            )
        )
        .withColumn("observed_to_expected", try_divide("observed", "expected"))
    )


def time_to_return_curve(encounters: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of no return by each day after discharge, per encounter type.

    Deaths are excluded. A patient's last encounter is right-censored at the latest admit date in
    the data, and counts as at risk until then.
    """
    dated_encounters = with_dates(encounters)
    followup_end = coalesce(
        "next_admit_date", dated_encounters.agg(F.max("admit_date")).scalar()
    )
    durations = (
        with_next_encounter(dated_encounters)
        .where(col("discharge_disposition") != "death")
        .withColumn("days", greatest(datediff(followup_end, "discharge_date"), lit(0)))
        .groupBy("encounter_type", "days")
        .agg(count("*").alias("ended"), count("next_admit_date").alias("returned"))
    )
    type_window = Window.partitionBy("encounter_type")
    survival = product(1 - col("returned") / col("at_risk")).over(
        type_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(type_window.orderBy(desc("days")))
        )
        .where(col("returned") > 0)
        .select(
            "encounter_type", "days", "at_risk", "returned", survival.alias("survival")
        )
    )

"""Utilization and cost metrics by service line, payer, patient segment and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    log1p,
    min_by,
    posexplode,
    signum,
    struct,
    try_divide,
    unix_date,
    when,
)

from caretrail.functions.exact import exact_sum, rate, to_decimal, integer_divide
from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.functions.times import (
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from caretrail.operators.history import SkewAwareWindow, count_before
from caretrail.operators.mart import (
    get_calendar_span,
    explode_date_range,
    count_facts_where,
    sum_stay_hundredths,
    with_claim_totals,
    with_dates,
    with_readmissions,
)
from caretrail.operators.skew import skew_aware_join
from caretrail.sources.scratch import materialize


def service_line_outcomes(
    encounter_totals: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute volume, cost, mean stay, deaths, denials and readmissions per service line from `billed_encounters`."""
    return (
        with_readmissions(encounter_totals, rules)
        .groupBy("service_line")
        .agg(
            F.sum("fact_rows").alias("encounters"),
            count_distinct("patient_id").alias("patients"),
            F.sum("cost").cast("double").alias("total_cost"),
            (sum_stay_hundredths() / 100 / F.sum("fact_rows")).alias("mean_stay_hours"),
            count_facts_where(col("discharge_disposition") == "death").alias("deaths"),
            F.sum("denials").alias("denials"),
            F.sum("readmissions").alias("readmissions_30d"),
        )
    )


def payer_denials(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Aggregate billed and denied claim counts and amounts by payer and service line."""
    is_denied = col("denied_flag") == 1
    amount = col("allowed_amount")
    return (
        skew_aware_join(
            claims, encounters.select("encounter_id", "service_line"), "encounter_id"
        )
        .groupBy("payer", "service_line")
        .agg(
            count("*").alias("claims"),
            count_if(is_denied).alias("denied_claims"),
            rate(count_if(is_denied), count("*")).alias("denial_rate"),
            exact_sum(amount).alias("allowed_amount"),
            exact_sum(when(is_denied, amount)).alias("denied_amount"),
        )
    )


def unbilled_encounters(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Count encounters without a claim, which have zero cost in the mart, by service line and encounter type.

    `missing_cost` is imputed from the mean cost of the group's billed encounters, or null if there are none.
    """
    unbilled_count = count_if(col("claims") == 0)
    billed_cost = exact_sum(col("cost"))
    return (
        with_claim_totals(encounters, claims)
        .groupBy("service_line", "encounter_type")
        .agg(
            count("*").alias("encounters"),
            unbilled_count.alias("unbilled_encounters"),
            billed_cost.alias("billed_cost"),
            (
                unbilled_count * try_divide(billed_cost, count("*") - unbilled_count)
            ).alias("missing_cost"),
        )
    )


def segment_utilization(journeys: DataFrame) -> DataFrame:
    """Aggregate utilization by risk segment, sex and age band, with all subtotals; a null dimension means all values."""
    age = col("age_years")
    age_band = (
        when(age < 18, "under_18")
        .when(age < 45, "18_44")
        .when(age < 65, "45_64")
        .otherwise("65_plus")
    )
    dimensions = ("risk_segment", "sex", "age_band")
    measures = {
        "patients": lit(1),
        "encounters": col("total_encounters"),
        "total_cost": to_decimal(col("total_cost")),
        "readmitted_patients": col("readmitted_30d"),
        "high_utilizers": col("high_utilizer_flag"),
        "deaths": col("mortality_flag"),
    }
    # Pre-aggregate by all dimensions, because the cube expands each input row into eight.
    return (
        journeys.withColumn("age_band", age_band)
        .groupBy(*dimensions)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("total_cost", col("total_cost").cast("double"))
    )


def cost_concentration(journeys: DataFrame) -> DataFrame:
    """Compute total cost and cumulative cost share for each patient percentile, from the highest cost down.

    A patient's global rank is their rank within a narrow cost band plus the number of patients in
    higher bands. The bands are logarithmic, so fewer than 50,000 cover the full range of a double.
    """
    cost = col("total_cost")
    cost_band = signum(cost).cast("long") * floor(log1p(F.abs(cost)) * 32)
    patients = materialize(
        journeys.select("patient_id", "total_cost", "high_utilizer_flag")
    ).withColumns({"band": cost_band, "dearest_first": -cost})
    band_window = Window.orderBy(desc("band"))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    band_offsets = (
        patients.groupBy("band")
        .count()
        .select(
            "band",
            (F.sum("count").over(band_window) - col("count")).alias("in_dearer_bands"),
            F.sum("count")
            .over(band_window.rowsBetween(*unbounded_frame))
            .alias("everyone"),
        )
    )
    ranked = SkewAwareWindow.of(
        patients, ["band"], ["dearest_first", "patient_id"]
    ).annotate(ahead=count_before())
    rank = col("in_dearer_bands") + col("ahead") + 1
    top_percent = integer_divide(100 * rank - 1, col("everyone")) + 1
    percentiles = (
        ranked.rows.join(broadcast(band_offsets), "band")
        .groupBy(top_percent.cast("int").alias("top_percent"))
        .agg(
            count("*").alias("patients"),
            F.sum("high_utilizer_flag").alias("high_utilizers"),
            F.min(cost).alias("lowest_cost"),
            F.sum(to_decimal(cost)).alias("total_cost"),
        )
    )
    percentile_window = Window.orderBy("top_percent")
    running_total, grand_total = (
        F.sum(cost).over(w).cast("double")
        for w in (percentile_window, percentile_window.rowsBetween(*unbounded_frame))
    )
    return percentiles.withColumns(
        {
            "total_cost": cost.cast("double"),
            "cumulative_share": try_divide(running_total, grand_total),
        }
    )


def rolling_high_utilizers(
    encounter_facts: DataFrame,
    window_days: int = 365,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the first and last dates on which each patient met the high-utilizer thresholds in a rolling window.

    The window runs over daily totals, which limits each patient to one row per calendar day.
    """
    admit_date = col("admit_date")
    cost = col("cost")
    trailing_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date(admit_date))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        encounter_facts.groupBy("patient_id", admit_date)
        .agg(
            count("*").alias("encounters"),
            F.sum(to_decimal(col("allowed_amount"))).alias("cost"),
        )
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in ("encounters", "cost")}
        )
        .where(rules.is_high_utilizer(col("encounters"), cost))
        .groupBy("patient_id")
        .agg(
            F.min(admit_date).alias("first_qualified_date"),
            F.max(admit_date).alias("last_qualified_date"),
            min_by("encounters", admit_date).alias("window_encounters"),
            min_by(cost, admit_date).cast("double").alias("window_cost"),
        )
    )


def daily_census(encounters: DataFrame) -> DataFrame:
    """Count inpatient admissions, discharges and beds occupied at midnight, per service line and day.

    The census is a running total of admissions minus discharges, so long stays add no processing cost.
    """
    stays = with_dates(encounters).where(
        (col("encounter_type") == "inpatient")
        & (col("discharge_datetime") >= col("admit_datetime"))
    )
    is_discharge = col("end_no") == 1
    daily_counts = (
        stays.select(
            "service_line",
            posexplode(array("admit_date", "discharge_date")).alias(
                "end_no", "calendar_date"
            ),
        )
        .groupBy("calendar_date", "service_line")
        .agg(
            count_if(~is_discharge).alias("admissions"),
            count_if(is_discharge).alias("discharges"),
        )
    )
    date_spine = (
        daily_counts.select("service_line")
        .distinct()
        .withColumn("span", get_calendar_span(encounters).select(struct("*")).scalar())
        .select(
            explode_date_range(col("span.first_day"), col("span.last_day")).alias(
                "calendar_date"
            ),
            "service_line",
        )
    )
    cumulative_window = Window.partitionBy("service_line").orderBy("calendar_date")
    return (
        date_spine.join(daily_counts, ["calendar_date", "service_line"], "left")
        .fillna(0)
        .withColumn(
            "census",
            F.sum(col("admissions") - col("discharges")).over(cumulative_window),
        )
    )


def cohort_retention(encounters: DataFrame) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by the month of their first encounter."""
    cohort, month = col("cohort"), col("month")
    activity = (
        encounters.groupBy(
            "patient_id", truncate_to_month(col("admit_datetime")).alias("month")
        )
        .count()
        .withColumn("cohort", F.min(month).over(Window.partitionBy("patient_id")))
        .groupBy(cohort, month)
        .agg(count("*").alias("active_patients"), F.sum("count").alias("encounters"))
    )
    cohort_size = min_by("active_patients", month).over(Window.partitionBy(cohort))
    return activity.select(
        format_month(cohort).alias("cohort_month"),
        calendar_months_between(cohort, month).alias("months_since"),
        cohort_size.alias("cohort_patients"),
        "active_patients",
        "encounters",
    ).withColumn("retention", col("active_patients") / col("cohort_patients"))

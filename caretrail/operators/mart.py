"""Build the mart's two dimension tables, two fact tables and two summary tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    month,
    rint,
    sequence,
    transform,
    when,
    year,
    zeroifnull,
)

from caretrail.functions.exact import DECIMAL_TYPE, flag, rounded_ratio, to_decimal
from caretrail.functions.rules import DEFAULT_RULES, BusinessRules
from caretrail.functions.times import (
    truncate_to_day,
    monday_week_number,
    format_month,
    rounded_hours_between,
)
from caretrail.operators.constraints import find_duplicate_keys
from caretrail.operators.history import SkewAwareWindow, next_non_null
from caretrail.operators.keys import split_by_buckets
from caretrail.operators.skew import (
    hint_build_side,
    is_broadcastable,
    skew_aware_join,
    get_shuffle_partitions,
)
from caretrail.sources.schemas import SOURCE_TABLES, Tables
from caretrail.sources.scratch import materialize

DIMENSIONS_AND_FACTS = ("dim_patient", "dim_date", "fact_encounter", "fact_lab_order")
SUMMARY_TABLES = ("mart_readmission_30d", "mart_patient_journey")
MART_TABLES = (*SOURCE_TABLES, *DIMENSIONS_AND_FACTS, *SUMMARY_TABLES)

# Encounter fact columns that also appear in the readmission table.
VISIT_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_type",
    "service_line",
    "admit_date",
    "discharge_date",
)

_FANOUT_ROWS_PER_TASK = 100_000


def dim_patient(patients: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Build the patient dimension: demographics and age as of the reporting date."""
    return patients.select(
        "patient_id",
        "birth_date",
        rules.age(col("birth_date")).alias("age_years"),
        "sex",
        "city",
        "risk_segment",
        "registered_date",
    )


def get_calendar_span(encounters: DataFrame) -> DataFrame:
    """Return one row with the calendar's `first_day` and `last_day`, both null if there are no encounters."""
    first_day = truncate_to_day(F.min("admit_datetime"))
    last_day = greatest(first_day, truncate_to_day(F.max("discharge_datetime")))
    return encounters.agg(first_day.alias("first_day"), last_day.alias("last_day"))


def explode_date_range(first_day: Column, last_day: Column) -> Column:
    """Generate one row per day from `first_day` to `last_day`, inclusive."""
    offsets = sequence(lit(0), datediff(last_day, first_day))
    return explode(transform(offsets, lambda offset: date_add(first_day, offset)))


def dim_date(encounters: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first admission to the last discharge."""
    day = col("calendar_date")
    return (
        get_calendar_span(encounters)
        .select(
            explode_date_range(col("first_day"), col("last_day")).alias("calendar_date")
        )
        .select(
            day,
            year(day).alias("year"),
            month(day).alias("month"),
            monday_week_number(day).alias("week_of_year"),
            format_month(day).alias("year_month"),
        )
    )


def with_dates(encounters: DataFrame) -> DataFrame:
    """Add `admit_date` and `discharge_date` to source encounters."""
    return encounters.withColumns(
        {
            "admit_date": truncate_to_day(col("admit_datetime")),
            "discharge_date": truncate_to_day(col("discharge_datetime")),
        }
    )


def with_claim_totals(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Add each encounter's `claims` and `denials` counts and exact decimal `cost`, all 0 if it has no claims."""
    totals = claims.groupBy("encounter_id").agg(
        count("*").alias("claims"),
        count_if(col("denied_flag") == 1).alias("denials"),
        F.sum(to_decimal(col("allowed_amount"))).alias("cost"),
    )
    joined_df = encounters.join(hint_build_side(totals), "encounter_id", "left").fillna(
        0, ["claims", "denials"]
    )
    return joined_df.withColumn("cost", zeroifnull("cost").cast(DECIMAL_TYPE))


def _select_stay_columns(encounters: DataFrame) -> DataFrame:
    stay_hours = rounded_hours_between(col("admit_datetime"), col("discharge_datetime"))
    return with_dates(encounters).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "encounter_type",
        "service_line",
        "primary_diagnosis_code",
        "discharge_disposition",
        stay_hours.alias("length_of_stay_hours"),
    )


def billed_encounters(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate encounter facts to one row per encounter, with the fact row count in `fact_rows`.

    Summaries build on this so that an encounter with very many claims is aggregated before any join or window.
    """
    return with_claim_totals(_select_stay_columns(encounters), claims).withColumn(
        "fact_rows", greatest("claims", lit(1))
    )


def fact_encounter(
    encounters: DataFrame, claims: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Build encounter facts with length of stay and claim details; amount and denial flag default to 0.

    An encounter with two claims appears twice. This is left for the quality gate to catch, because
    summing the claims would hide double billing. Small claims inputs are broadcast if `may_broadcast` is set.
    """
    stays = _select_stay_columns(encounters)
    claim_details = claims.select("encounter_id", "allowed_amount", "denied_flag")
    return skew_aware_join(
        claim_details, stays, "encounter_id", "right", may_broadcast=may_broadcast
    ).select(
        *stays.columns,
        coalesce(F.round("allowed_amount", 2), lit(0.0)).alias("allowed_amount"),
        coalesce("denied_flag", lit(0)).alias("denied_flag"),
    )


def fact_lab_order(
    lab_orders: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build lab order facts with the order date and an abnormal result flag."""
    return lab_orders.select(
        "lab_order_id",
        "encounter_id",
        "patient_id",
        truncate_to_day(col("order_datetime")).alias("order_date"),
        "lab_test",
        "result_value",
        "result_status",
        flag(rules.is_abnormal(col("result_status"))).alias("abnormal_flag"),
    )


def with_next_encounter(
    encounters: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add `next_encounter_id`, `next_admit_date` and `readmitted_30d` to encounters with date columns.

    A patient's encounters are ordered by admit date, then id. Only the next encounter is checked, so
    a visit on the day of discharge masks a later readmission. All encounter types are included.
    Each column in `also` must be non-null and is also taken from the next encounter, as `next_<name>`.
    """
    window = SkewAwareWindow.of(
        encounters, ["patient_id"], ["admit_date", "encounter_id"]
    ).annotate(
        **{
            f"next_{name}": next_non_null(col(name))
            for name in ("encounter_id", "admit_date", *also)
        }
    )
    is_readmitted = rules.is_readmission(col("discharge_date"), col("next_admit_date"))
    return window.rows.withColumn("readmitted_30d", flag(is_readmitted))


def _self_readmission_flag(rules: BusinessRules) -> Column:
    """Return the readmission flag for a fact row followed by another row of the same encounter."""
    return flag(rules.is_readmission(col("discharge_date"), col("admit_date")))


def with_readmissions(
    encounter_totals: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add `readmissions`, each encounter's count of flagged fact rows, to `billed_encounters` output."""
    readmissions = col("readmitted_30d") + (
        col("fact_rows") - 1
    ) * _self_readmission_flag(rules)
    return with_next_encounter(encounter_totals, rules).withColumn(
        "readmissions", readmissions
    )


def mart_readmission_30d(
    encounters: DataFrame, claims: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Link each encounter fact to the patient's next one and flag it if that is a readmission.

    An encounter with several claims has one fact row per claim. All but the last are followed by the
    same encounter, so they are generated separately and bypass the window.
    """
    visits = with_dates(encounters).select(*VISIT_COLUMNS)
    duplicate_keys = find_duplicate_keys(claims, "encounter_id")
    candidate_df = (
        visits
        if is_broadcastable(claims)
        else split_by_buckets(visits, duplicate_keys, "encounter_id")[0]
    )
    num_extra = col("occurrences") - 1
    extra_facts = (
        candidate_df.join(hint_build_side(duplicate_keys), "encounter_id")
        .withColumn(
            "first", explode(sequence(lit(1), num_extra, lit(_FANOUT_ROWS_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(visits), "encounter_id", "first")
        .withColumn(
            "copy",
            explode(
                sequence(
                    "first", least(col("first") + _FANOUT_ROWS_PER_TASK - 1, num_extra)
                )
            ),
        )
        .select(
            *VISIT_COLUMNS, "encounter_id", "admit_date", _self_readmission_flag(rules)
        )
    )
    return with_next_encounter(visits, rules).union(extra_facts)


def _aggregate_per_patient(
    patients: DataFrame,
    encounter_totals: DataFrame,
    rules: BusinessRules,
    *extra_aggs: Column,
) -> DataFrame:
    totals = encounter_totals.groupBy("patient_id").agg(
        F.sum("fact_rows").alias("total_encounters"),
        F.sum("cost").cast("double").alias("total_cost"),
        *extra_aggs,
    )
    is_high_utilizer = rules.is_high_utilizer(
        col("total_encounters"), col("total_cost")
    )
    return (
        hint_build_side(patients)
        .join(totals, "patient_id")
        .withColumn("high_utilizer_flag", flag(is_high_utilizer))
    )


def patient_costs(
    patients: DataFrame,
    encounter_totals: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute encounter count, cost and high-utilizer flag for each patient in `billed_encounters` output."""
    return _aggregate_per_patient(
        patients.select("patient_id"), encounter_totals, rules
    )


def count_facts_where(condition: Column) -> Column:
    """Count the fact rows matching `condition`, as an aggregate over `billed_encounters` output."""
    return F.sum(when(condition, col("fact_rows")).otherwise(0))


def sum_stay_hundredths() -> Column:
    """Sum the fact rows' length of stay in hundredths of an hour, over `billed_encounters` output."""
    return F.sum(
        rint(col("length_of_stay_hours") * 100).cast("long") * col("fact_rows")
    )


def patient_utilization(
    patient_dimension: DataFrame,
    outcomes: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate visits, length of stay, cost and outcomes for each patient with an encounter.

    `outcomes` is the output of `with_readmissions` or `get_stored_outcomes`.
    """
    encounter_type = col("encounter_type")
    return _aggregate_per_patient(
        patient_dimension.select(
            "patient_id", "age_years", "sex", "city", "risk_segment"
        ),
        outcomes,
        rules,
        F.min("admit_date").alias("first_encounter_date"),
        F.max("discharge_date").alias("last_encounter_date"),
        count_facts_where(encounter_type == "emergency").alias("emergency_visits"),
        count_facts_where(encounter_type == "inpatient").alias("inpatient_stays"),
        count_facts_where(encounter_type == "outpatient").alias("outpatient_visits"),
        rounded_ratio(sum_stay_hundredths(), 24 * 100, 2).alias("total_los_days"),
        flag(F.sum("readmissions") > 0).alias("readmitted_30d"),
        F.sum("readmissions").alias("readmission_events"),
        F.max(flag(col("discharge_disposition") == "death")).alias("mortality_flag"),
    )


def get_stored_outcomes(
    encounter_facts: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Return rows with the same per-patient totals as `with_readmissions`, using two stored tables and no window."""
    facts = encounter_facts.withColumns(
        {
            "fact_rows": lit(1),
            "cost": to_decimal(col("allowed_amount")),
            "readmissions": lit(0),
        }
    )
    events = readmissions.where(col("readmitted_30d") == 1).select(
        "patient_id", lit(1).alias("readmissions")
    )
    return facts.unionByName(events, allowMissingColumns=True)


def with_lab_totals(patients: DataFrame, lab_facts: DataFrame) -> DataFrame:
    """Add each patient's lab order counts. Orders are attributed by their own `patient_id`, not their encounter's."""
    totals = lab_facts.groupBy("patient_id").agg(
        count("*").alias("total_lab_orders"),
        F.sum("abnormal_flag").alias("abnormal_lab_orders"),
    )
    return patients.join(hint_build_side(totals), "patient_id", "left").fillna(
        0, totals.columns[1:]
    )


def mart_patient_journey(
    patient_dimension: DataFrame,
    outcomes: DataFrame,
    lab_facts: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the patient journey summary, with one row for each patient who has an encounter."""
    return with_lab_totals(
        patient_utilization(patient_dimension, outcomes, rules), lab_facts
    ).select(
        "patient_id",
        "age_years",
        "sex",
        "city",
        "risk_segment",
        "first_encounter_date",
        "last_encounter_date",
        "total_encounters",
        "emergency_visits",
        "inpatient_stays",
        "outpatient_visits",
        "total_los_days",
        "total_cost",
        "total_lab_orders",
        "abnormal_lab_orders",
        "readmitted_30d",
        "readmission_events",
        "mortality_flag",
        "high_utilizer_flag",
    )


def derive_table(
    name: str, tables: Tables, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the named mart table from the source tables."""
    match name:
        case "dim_patient":
            return dim_patient(tables["src_patients"], rules)
        case "dim_date":
            return dim_date(tables["src_encounters"])
        case "fact_encounter":
            return fact_encounter(tables["src_encounters"], tables["src_claims"])
        case "fact_lab_order":
            return fact_lab_order(tables["src_lab_orders"], rules)
        case "mart_readmission_30d":
            return mart_readmission_30d(
                tables["src_encounters"], tables["src_claims"], rules
            )
        case "mart_patient_journey":
            outcomes = with_readmissions(
                billed_encounters(tables["src_encounters"], tables["src_claims"]), rules
            )
            patients, labs = (
                derive_table(upstream, tables, rules)
                for upstream in ("dim_patient", "fact_lab_order")
            )
            return mart_patient_journey(patients, outcomes, labs, rules)
    raise KeyError(name)


class DerivedMart(Mapping[str, DataFrame]):
    """A mapping of the ten mart tables, derived lazily from the sources instead of read from a stored mart."""

    def __init__(self, sources: Tables, rules: BusinessRules = DEFAULT_RULES):
        self._sources = sources
        self._rules = rules
        self._derived: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self._sources[name]
        if name not in self._derived:
            self._derived[name] = derive_table(name, self._sources, self._rules)
        return self._derived[name]

    def __iter__(self) -> Iterator[str]:
        return iter(MART_TABLES)

    def __len__(self) -> int:
        return len(MART_TABLES)

    def keep(self, name: str) -> None:
        """Materialize a table in the current scratch space so later reads reuse it."""
        self._derived[name] = materialize(self[name], compact=True)

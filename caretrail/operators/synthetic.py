"""Generate seeded synthetic patients, encounters, lab orders and claims for development and load tests.

Each row depends only on the seed and its parent row, so tables of any size can be generated in
parallel, and the same seed produces the same rows regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_sub,
    explode,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rint,
    sequence,
    transform,
    when,
    xxhash64,
)

from caretrail.functions.draws import RowRandom, map_category, poisson
from caretrail.functions.exact import flag
from caretrail.functions.rules import DAYS_PER_YEAR, DEFAULT_RULES
from caretrail.functions.times import hours, hours_between
from caretrail.operators.skew import get_shuffle_partitions
from caretrail.sources.schemas import ENCOUNTERS
from caretrail.sources.scratch import materialize

DEFAULT_PATIENT_COUNT = 1500
DEFAULT_SEED = 42


@dataclass(frozen=True)
class RiskProfile:
    share: float
    extra_visits: float
    encounter_types: dict[str, float]
    stay_factor: float
    inpatient_mortality: float


# Synthetic population parameters. Mappings give the probability of each value; tuples are sampled uniformly.
RISK_PROFILES = {
    "low": RiskProfile(
        0.42,
        1.5,
        {"outpatient": 0.76, "emergency": 0.18, "inpatient": 0.06},
        0.85,
        0.002,
    ),
    "moderate": RiskProfile(
        0.34,
        2.3,
        {"outpatient": 0.62, "emergency": 0.26, "inpatient": 0.12},
        1.0,
        0.006,
    ),
    "high": RiskProfile(
        0.18,
        3.5,
        {"outpatient": 0.48, "emergency": 0.32, "inpatient": 0.20},
        1.25,
        0.018,
    ),
    "complex": RiskProfile(
        0.06,
        5.0,
        {"outpatient": 0.34, "emergency": 0.35, "inpatient": 0.31},
        1.55,
        0.045,
    ),
}
SEX_WEIGHTS = {"F": 0.53, "M": 0.47}
CITIES = ("Sao Paulo", "Campinas", "Santos", "Sorocaba", "Guarulhos", "Osasco")
SERVICE_LINE_WEIGHTS = {
    "primary_care": 0.30,
    "cardiology": 0.17,
    "oncology": 0.08,
    "orthopedics": 0.12,
    "emergency": 0.22,
    "surgery": 0.11,
}
DIAGNOSES = ("I10", "E11", "J18", "I50", "C80", "S72", "N39", "R07", "K35", "O80")
SURVIVOR_DISPOSITION_WEIGHTS = {"home": 0.78, "home_health": 0.14, "transfer": 0.08}
RESULT_STATUS_WEIGHTS = {"normal": 0.73, "high": 0.14, "low": 0.10, "critical": 0.03}
PAYER_WEIGHTS = {
    "commercial": 0.48,
    "medicare": 0.27,
    "medicaid": 0.18,
    "self_pay": 0.07,
}
DENIAL_RATE = 0.055
# A visit's number is the last digit of its encounter id.
MAX_VISITS = 10

# Age in years and length of stay in hours: mean and standard deviation (gamma shape and scale for inpatients), then bounds.
AGE, AGE_LIMITS = (56, 22), (0, 96)
OUTPATIENT_STAY = (1.2, 0.4)
OUTPATIENT_LIMITS = (0.3, 6)
EMERGENCY_STAY = (7.5, 3.0)
EMERGENCY_LIMITS = (1, 36)
INPATIENT_STAY = (2.4, 34)
INPATIENT_LIMITS = (12, 720)

# Inclusive uniform ranges: day offsets from a start date, hours, days, and price per hour of stay.
FIRST_REGISTRATION = date(2024, 1, 1)
REGISTRATION_DAYS = (0, 649)
FIRST_VISIT = date(2025, 1, 1)
FIRST_VISIT_DAYS = (0, 119)
HOURS_UNTIL_ADMISSION = (7, 21)
DAYS_BETWEEN_VISITS = (7, 94)
HOURLY_PRICE = (45, 190)

# The mean number of lab orders and the base price, by encounter type.
MEAN_LAB_ORDERS = {"outpatient": 1.0, "emergency": 2.2, "inpatient": 4.0}
BASE_PRICES = {"outpatient": 180, "emergency": 1200, "inpatient": 9500}

# The lab tests and their normal ranges.
NORMAL_RANGES = {
    "cbc": (4.5, 11.0),
    "creatinine": (0.6, 1.2),
    "troponin": (0.0, 0.04),
    "glucose": (70.0, 140.0),
    "lactate": (0.5, 2.0),
    "crp": (0.0, 5.0),
}
# An abnormal value is the nearest bound of the normal range multiplied by a factor from these ranges.
ABNORMAL_FACTORS = {"high": (1.1, 2.0), "low": (0.35, 0.85), "critical": (2.0, 4.0)}

_PATIENTS_PER_TASK = 1_000_000


def _with_row_seed(
    df: DataFrame, seed: int, table_name: str, *key_columns: str
) -> DataFrame:
    return df.withColumn(
        "row_seed", xxhash64(lit(seed).cast("long"), lit(table_name), *key_columns)
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _by_risk_segment(get_value: Callable[[RiskProfile], Any]) -> Column:
    values = {name: get_value(profile) for name, profile in RISK_PROFILES.items()}
    return map_category(col("risk_segment"), values, default="low")


def _by_encounter_type(values: dict[str, Any]) -> Column:
    return map_category(col("encounter_type"), values, default="outpatient")


def _encode_id_as_digits(patient_id: Column) -> Column:
    """Encode an id as a unique digit string: 0 plus the number for `PAT-<number>`, otherwise 1 plus the id's bytes."""
    numeric_suffix = regexp_extract(patient_id, r"\APAT-(\d+)\z", 1)
    hex_bytes = regexp_extract_all(F.hex(patient_id), lit(".."), 0)
    decimal_bytes = array_join(
        transform(hex_bytes, lambda byte: lpad(conv(byte, 16, 10), 3, "0")), ""
    )
    return when(numeric_suffix != "", concat(lit("0"), numeric_suffix)).otherwise(
        concat(lit("1"), decimal_bytes)
    )


def patients(
    spark: SparkSession, count: int = DEFAULT_PATIENT_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate patients numbered from 1 to `count`, with independently sampled demographics."""
    rng = RowRandom(col("row_seed"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _PATIENTS_PER_TASK
    )
    age = rint(_clip(rng.normal("age", *AGE), *AGE_LIMITS))
    return _with_row_seed(
        spark.range(1, count + 1, numPartitions=num_partitions), seed, "patients", "id"
    ).select(
        format_string("PAT-%06d", "id").alias("patient_id"),
        date_sub(lit(DEFAULT_RULES.as_of), (age * DAYS_PER_YEAR).cast("int")).alias(
            "birth_date"
        ),
        rng.weighted("sex", SEX_WEIGHTS).alias("sex"),
        rng.one_of("city", CITIES).alias("city"),
        rng.weighted(
            "risk", {name: risk.share for name, risk in RISK_PROFILES.items()}
        ).alias("risk_segment"),
        date_add(
            lit(FIRST_REGISTRATION), rng.integer("registered", *REGISTRATION_DAYS)
        ).alias("registered_date"),
    )


def _generate_visits(patients_df: DataFrame, seed: int) -> DataFrame:
    """Generate one row per patient and `visit` number, with the start date of the patient's care."""
    rng = RowRandom(col("row_seed"))
    # Repartitioning these two columns now avoids shuffling the exploded visits for the admit-time window.
    # The partition count is explicit because the workload depends on rows that have not been generated yet.
    df = patients_df.select("patient_id", "risk_segment")
    df = df.repartition(get_shuffle_partitions(df), "patient_id")
    df = _with_row_seed(df, seed, "histories", "patient_id").withColumns(
        {
            "digits": _encode_id_as_digits(col("patient_id")),
            "first_day": date_add(
                lit(FIRST_VISIT), rng.integer("first_day", *FIRST_VISIT_DAYS)
            ),
            "chance": rng.uniform("visits"),
        }
    )
    last_visit = least(
        _by_risk_segment(lambda risk: poisson(col("chance"), risk.extra_visits)),
        lit(MAX_VISITS - 1),
    )
    return df.withColumn("visit", explode(sequence(lit(0), last_visit)))


def encounters(patients_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one to ten consecutive encounters per patient; utilization, length of stay and mortality rise with risk."""
    rng = RowRandom(col("row_seed"))
    encounter_type = col("encounter_type")
    stay_factor = _by_risk_segment(lambda risk: risk.stay_factor)
    stay_hours = {
        "outpatient": _clip(rng.normal("stay", *OUTPATIENT_STAY), *OUTPATIENT_LIMITS),
        "emergency": _clip(
            rng.normal("stay", *EMERGENCY_STAY) * stay_factor, *EMERGENCY_LIMITS
        ),
        "inpatient": _clip(
            rng.gamma("stay", *INPATIENT_STAY) * stay_factor, *INPATIENT_LIMITS
        ),
    }
    is_death = (encounter_type == "inpatient") & (
        rng.uniform("death") < _by_risk_segment(lambda risk: risk.inpatient_mortality)
    )
    visits = (
        _with_row_seed(
            _generate_visits(patients_df, seed),
            seed,
            "encounters",
            "patient_id",
            "visit",
        )
        .withColumn(
            "encounter_type",
            _by_risk_segment(lambda risk: rng.weighted("type", risk.encounter_types)),
        )
        .withColumns(
            {
                "encounter_id": concat(
                    lit("ENC-"), "digits", col("visit").cast("string")
                ),
                "service_line": when(
                    encounter_type == "emergency", encounter_type
                ).otherwise(rng.weighted("line", SERVICE_LINE_WEIGHTS)),
                "primary_diagnosis_code": rng.one_of("diagnosis", DIAGNOSES),
                "discharge_disposition": when(is_death, "death").otherwise(
                    rng.weighted("exit", SURVIVOR_DISPOSITION_WEIGHTS)
                ),
                "wait": hours(1) * rng.integer("wait", *HOURS_UNTIL_ADMISSION),
                "stay": hours(1) * _by_encounter_type(stay_hours),
                "pause": hours(24) * rng.integer("pause", *DAYS_BETWEEN_VISITS),
            }
        )
    )
    # Offset each visit by the duration of all prior visits and their gaps; visits ending in death add no offset.
    duration_with_gap = when(
        col("discharge_disposition") != "death",
        col("wait") + col("stay") + col("pause"),
    )
    prior_visits_window = (
        Window.partitionBy("patient_id")
        .orderBy("visit")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed = coalesce(F.sum(duration_with_gap).over(prior_visits_window), hours(0))
    return (
        visits.withColumn(
            "admit_datetime",
            col("first_day").cast("timestamp_ntz") + elapsed + col("wait"),
        )
        .withColumn("discharge_datetime", col("admit_datetime") + col("stay"))
        .select(*ENCOUNTERS.columns)
    )


def lab_orders(encounters_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a Poisson-distributed number of lab orders at each admission, with values consistent with their status."""
    rng = RowRandom(col("row_seed"))
    order_count = _by_encounter_type(
        {
            encounter_type: poisson(col("chance"), mean)
            for encounter_type, mean in MEAN_LAB_ORDERS.items()
        }
    )
    numbered_orders = (
        _with_row_seed(encounters_df, seed, "panels", "encounter_id")
        .withColumn("chance", rng.uniform("orders"))
        .select(
            "*",
            posexplode(array_repeat(lit(0), order_count)).alias("order_no", "unused"),
        )
    )
    ranges = {test: list(bounds) for test, bounds in NORMAL_RANGES.items()}
    low, high = (
        map_category(col("lab_test"), ranges, default="cbc")[i] for i in (0, 1)
    )
    values_by_status = {"normal": rng.uniform("value", low, high)} | {
        status: (low if status == "low" else high) * rng.uniform("value", *factors)
        for status, factors in ABNORMAL_FACTORS.items()
    }
    return (
        _with_row_seed(numbered_orders, seed, "lab_orders", "encounter_id", "order_no")
        .withColumn("lab_test", rng.one_of("test", list(NORMAL_RANGES)))
        .withColumn("result_status", rng.weighted("status", RESULT_STATUS_WEIGHTS))
        .select(
            concat_ws("-", lit("LAB"), "encounter_id", col("order_no") + 1).alias(
                "lab_order_id"
            ),
            "encounter_id",
            "patient_id",
            col("admit_datetime").alias("order_datetime"),
            "lab_test",
            F.round(
                map_category(col("result_status"), values_by_status, default="normal"),
                2,
            ).alias("result_value"),
            "result_status",
        )
    )


def generate_claims(encounters_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one claim per encounter, charging a base price for its type plus an hourly rate."""
    rng = RowRandom(col("row_seed"))
    stay_hours = hours_between(col("admit_datetime"), col("discharge_datetime"))
    return _with_row_seed(encounters_df, seed, "claims", "encounter_id").select(
        concat(lit("CLM-"), "encounter_id").alias("claim_id"),
        "encounter_id",
        "patient_id",
        rng.weighted("payer", PAYER_WEIGHTS).alias("payer"),
        F.round(
            _by_encounter_type(BASE_PRICES)
            + stay_hours * rng.uniform("rate", *HOURLY_PRICE),
            2,
        ).alias("allowed_amount"),
        flag(rng.uniform("denial") < DENIAL_RATE).alias("denied_flag"),
    )


def sources(
    spark: SparkSession,
    patient_count: int = DEFAULT_PATIENT_COUNT,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Generate all four mutually consistent source tables. Encounters are materialized eagerly for reuse."""
    patients_df = patients(spark, patient_count, seed)
    encounters_df = materialize(encounters(patients_df, seed))
    return {
        "src_patients": patients_df,
        "src_encounters": encounters_df,
        "src_lab_orders": lab_orders(encounters_df, seed),
        "src_claims": generate_claims(encounters_df, seed),
    }

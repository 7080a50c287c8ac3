"""Approximate statistics from mergeable sketches and samples, using one scan and no full shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    substring,
    trim,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from caretrail.functions.times import format_month, truncate_to_month
from caretrail.operators.skew import union_all
from caretrail.sources.schemas import CLAIMS, ENCOUNTERS, ENTITIES, LAB_ORDERS, Tables

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Limits a percentile's rank error to 1/2000 of the group size.
_PERCENTILE_ACCURACY = 2000
# Enough counters to keep a frequent value's count error below 0.1% of all rows.
_FREQUENCY_COUNTERS = 4096
# Table-wide sketches are first merged in this many groups, so no single task receives all of them.
_MERGE_GROUPS = 256


def _hll_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which must count as a distinct value here.
    return hll_sketch_agg(xxhash64(column), _DISTINCT_PRECISION)


def _merge_and_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def _aggregate_by_merge_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    return _with_merge_group(df).groupBy("merge_group").agg(*aggregates)


def _percentile_aggregates(column: str, **quantiles: float) -> list[Column]:
    """Return one aggregate per named quantile. Spark computes their shared sketch only once."""
    values = percentile_approx(column, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return [values[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients per service line by month, by year and overall (period 'all')."""
    month = format_month(col("month"))
    return (
        encounters.groupBy(
            truncate_to_month(col("admit_datetime")).alias("month"), "service_line"
        )
        .agg(
            count("*").alias("encounters"), _hll_sketch("patient_id").alias("patients")
        )
        .withColumn("period", explode(array(month, substring(month, 1, 4), lit("all"))))
        .groupBy("period", "service_line")
        .agg(
            F.sum("encounters").alias("encounters"),
            _merge_and_estimate("patients").alias("approx_patients"),
        )
    )


def stay_cost_percentiles(encounter_facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of length of stay and cost per service line and encounter type."""
    return encounter_facts.groupBy("service_line", "encounter_type").agg(
        count("*").alias("encounters"),
        *_percentile_aggregates(
            "length_of_stay_hours", stay_p50=0.5, stay_p90=0.9, stay_p99=0.99
        ),
        *_percentile_aggregates(
            "allowed_amount", cost_p50=0.5, cost_p90=0.9, cost_p99=0.99
        ),
    )


def lab_percentiles(lab_orders: DataFrame) -> DataFrame:
    """Estimate each lab test's monthly median and central 95% range, to reveal drift and unit changes."""
    return (
        lab_orders.groupBy(
            "lab_test", truncate_to_month(col("order_datetime")).alias("year_month")
        )
        .agg(
            count("*").alias("results"),
            *_percentile_aggregates(
                "result_value", value_low=0.025, value_median=0.5, value_high=0.975
            ),
        )
        .withColumn("year_month", format_month(col("year_month")))
    )


def find_heavy_hitter_patient_ids(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Return patient ids (often placeholders) with at least `min_share` of a table's rows, and their estimated counts.

    The threshold is lowered to 75% of `min_share` to avoid false negatives from estimation error.
    """
    threshold = 0.75 * min_share
    num_counters = max(_FREQUENCY_COUNTERS, round(40 / min_share))
    sketch = call_function("approx_top_k_accumulate", "patient_id", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(round(2 / min_share))
    )

    def build_partial_sketches(table: str) -> DataFrame:
        partial_sketches = _aggregate_by_merge_group(
            tables[table], count("*").alias("rows"), sketch.alias("sketch")
        )
        return partial_sketches.withColumn("table_name", lit(table))

    return (
        union_all(
            build_partial_sketches(entity.table)
            for entity in (ENCOUNTERS, LAB_ORDERS, CLAIMS)
        )
        .groupBy("table_name")
        .agg(F.sum("rows").alias("table_rows"), candidates.alias("candidates"))
        .select(
            "table_name",
            inline("candidates").alias("patient_id", "approx_rows"),
            "table_rows",
        )
        .where(col("approx_rows") >= threshold * col("table_rows"))
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each string column's row count, blank count, maximum length and approximate distinct count."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    partial_aggs = (
        struct(
            count_if(trim(name) == "").alias("blank"),
            F.max(length(name)).alias("longest"),
            _hll_sketch(name).alias("sketch"),
        ).alias(name)
        for name in string_columns
    )
    final_aggs = (
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("rows")).alias("total_rows"),
            zeroifnull(F.sum(f"{name}.blank")).alias("blank_rows"),
            zeroifnull(F.max(f"{name}.longest")).alias("max_length"),
            _merge_and_estimate(f"{name}.sketch").alias("approx_distinct"),
        )
        for name in string_columns
    )
    partial_stats = _aggregate_by_merge_group(
        df, count("*").alias("rows"), *partial_aggs
    )
    return partial_stats.agg(array(*final_aggs).alias("columns")).select(
        inline("columns")
    )


def profile_sources(tables: Tables) -> DataFrame:
    """Profile the string columns of all four source tables."""
    return union_all(
        profile_text_columns(tables[entity.table]).select(
            lit(entity.table).alias("table_name"), "*"
        )
        for entity in ENTITIES
    )


def sample_claims_for_audit(
    claims: DataFrame, per_payer: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of claims, stratified by payer, with sampling weights.

    The claims with the smallest seeded hashes are selected. Selection runs within each merge group
    first, so no single task has to process all of a large payer's claims.
    """

    def sample_per_group(df: DataFrame, *group_columns: str) -> DataFrame:
        window = Window.partitionBy(*group_columns).orderBy("ticket", "claim_id")
        return df.withColumn("place", row_number().over(window)).where(
            col("place") <= per_payer
        )

    hashed_claims = _with_merge_group(claims).withColumn(
        "ticket", xxhash64(lit(seed).cast("long"), "claim_id")
    )
    payer_counts = claims.groupBy("payer").agg(count("*").alias("payer_claims"))
    return (
        sample_per_group(
            sample_per_group(hashed_claims, "payer", "merge_group"), "payer"
        )
        .join(payer_counts, "payer")
        .select("claim_id", "payer", "allowed_amount", "denied_flag", "payer_claims")
        .withColumn(
            "weight", col("payer_claims") / least("payer_claims", lit(per_payer))
        )
    )

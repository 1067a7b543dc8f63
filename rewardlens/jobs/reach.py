"""Estimate distinct referrers and referees over any period from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    col,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from rewardlens.functions.clock import to_local_date, format_month
from rewardlens.plans.entities import select_cleaned
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.scratch import new_scratch_path
from rewardlens.sources.tables import Source, open_tables

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
LOG2_REGISTERS = 14
_DISTINCT_COUNT_COLUMNS = {"referrers": "referrer_id", "referees": "referee_id"}


def build_daily_sketches(raw_referrals: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of referrers and referees per local date and referral source."""
    referrals = select_cleaned(
        raw_referrals,
        REFERRALS,
        "referral_at",
        "referral_source",
        *_DISTINCT_COUNT_COLUMNS.values(),
    )
    return (
        referrals.groupBy(
            to_local_date("referral_at").alias("referral_day"), "referral_source"
        )
        .agg(
            *[
                hll_sketch_agg(key, LOG2_REGISTERS).alias(name)
                for name, key in _DISTINCT_COUNT_COLUMNS.items()
            ]
        )
        .filter(isnotnull("referral_day"))
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by month and source, by month, and overall.

    Overlapping sketches do not cause double counting.
    """
    levels = lit(["month_source", "month", "total"])
    estimates = {
        f"approx_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return (
        sketches.withColumn("referral_month", format_month(col("referral_day")))
        .rollup("referral_month", "referral_source")
        .agg(
            get(levels, bit_count(grouping_id())).alias("level"),
            *[estimate.alias(name) for name, estimate in estimates.items()],
        )
        .select("level", "referral_month", "referral_source", *estimates)
    )


def approx_programme_reach(
    spark: SparkSession, source: Source, sketch_path: str | None = None
) -> DataFrame:
    """Append daily sketches to ``sketch_path`` and estimate distinct referrers and referees."""
    sketch_path = sketch_path or new_scratch_path(spark, "reach")
    sketches = build_daily_sketches(open_tables(spark, source)[REFERRALS])
    sketches.write.parquet(sketch_path, mode="append")
    return estimate_monthly_reach(
        spark.read.schema(sketches.schema).parquet(sketch_path)
    )

"""Forecast daily referrals per club several weeks ahead.

A forecast is the product of the club's recent level, a weekday share and the programme's growth.
Small clubs are too noisy to estimate their own weekly seasonality or trend, so both draw on
programme-wide estimates. Days are indexed by their ``offset`` from the first forecast day.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from rewardlens.functions.clock import to_local_date
from rewardlens.functions.logic import sum_where
from rewardlens.operators.joins import lookup
from rewardlens.plans.entities import current_referrals, with_current_profile
from rewardlens.sources.scratch import checkpoint
from rewardlens.sources.tables import Source, Tables, open_tables

FORECAST_START = date(2024, 5, 4)
HORIZON_DAYS = 28

# Half-life of the exponential decay used to weight past days.
_HALF_LIFE_DAYS = 90
# Prior strength: at this many referrals, a club's weekday shares weigh as much as the programme's.
_PRIOR_REFERRALS = 500
# Added to the variance of the training day offsets to damp the trend when the history is short.
_TREND_DAMPING = 21**2


@dataclass(frozen=True)
class ProgrammeShape:
    """Programme-wide seasonality and trend. The lists are indexed by day offset modulo 7."""

    shares: list[float]
    weighted_days: list[float]
    centre: float
    daily_growth: float

    @classmethod
    def from_totals(cls, totals: dict[int, int]) -> "ProgrammeShape":
        """Fit to programme-wide daily totals keyed by negative offset; missing days count as 0."""
        offsets = np.arange(min([*totals, -7]), 0)
        counts = np.array([totals.get(offset, 0) for offset in offsets], dtype=float)
        weights = 0.5 ** (-offsets / _HALF_LIFE_DAYS)
        weekday_totals = np.bincount(offsets % 7, weights * counts) + 1e-9
        mean_offset = np.average(offsets, weights=weights)
        damped_variance = (
            np.average((offsets - mean_offset) ** 2, weights=weights) + _TREND_DAMPING
        )
        growth = (
            np.sum(weights * counts * (offsets - mean_offset))
            / weekday_totals.sum()
            / damped_variance
        )
        return cls(
            shares=(weekday_totals / weekday_totals.sum()).tolist(),
            weighted_days=np.bincount(offsets % 7, weights).tolist(),
            centre=float(mean_offset),
            daily_growth=float(growth),
        )


def count_daily_club_referrals(tables: Tables) -> DataFrame:
    """Count referrals by the referrer's club and local date, omitting days with no referrals."""
    return (
        current_referrals(tables, "referral_at", "referrer_id")
        .dropna()
        .groupBy("referrer_id", to_local_date("referral_at").alias("day"))
        .count()
        .transform(with_current_profile, tables, "homeclub")
        .filter(isnotnull("homeclub"))
        .groupBy("homeclub", "day")
        .agg(F.sum("count").alias("referrals"))
    )


def forecast_volumes(history_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each club's daily referrals from ``start``, using only the history before it.

    ``history_df`` is the output of ``count_daily_club_referrals``.
    """
    offset = col("offset")
    train_df = history_df.withColumn("offset", datediff("day", lit(start))).filter(
        offset < 0
    )
    # Safe to collect: there is only one row per calendar day.
    shape = ProgrammeShape.from_totals(
        dict(train_df.groupBy("offset").sum("referrals").collect())
    )

    weekday = pmod(offset, 7)
    weighted_referrals = col("referrals") * F.pow(0.5, -offset / _HALF_LIFE_DAYS)
    club_stats_df = train_df.groupBy("homeclub").agg(
        F.sum(weighted_referrals).alias("mass"),
        array(
            *[sum_where(weekday == day, weighted_referrals) for day in range(7)]
        ).alias("own"),
    )
    prior_count = _PRIOR_REFERRALS * get(lit(shape.shares), weekday)
    weekday_share = (get("own", weekday) + prior_count) / (
        col("mass") + _PRIOR_REFERRALS
    )
    level = col("mass") * weekday_share / get(lit(shape.weighted_days), weekday)
    growth = greatest(1 + shape.daily_growth * (offset - shape.centre), lit(0.0))
    return club_stats_df.withColumn(
        "offset", explode(sequence(lit(0), lit(days - 1)))
    ).select(
        "homeclub",
        date_add(lit(start), offset).alias("day"),
        (level * growth).alias("forecast"),
    )


def club_volume_forecast(
    spark: SparkSession,
    source: Source,
    start: date = FORECAST_START,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each club's daily forecast from ``start``, joined with the held-out actual counts."""
    counts_df = checkpoint(count_daily_club_referrals(open_tables(spark, source)))
    return lookup(
        forecast_volumes(counts_df, start, days), counts_df, ["homeclub", "day"]
    ).select(
        "homeclub",
        col("day").alias("forecast_day"),
        zeroifnull("referrals").alias("actual"),
        "forecast",
    )

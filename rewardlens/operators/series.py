"""Gap-filled daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, zeroifnull

from rewardlens.sources.scratch import checkpoint


def daily_sums(
    events: DataFrame,
    key: str,
    date_col: str,
    amount_cols: Sequence[str],
    *,
    spanning: Column | None = None
) -> DataFrame:
    """Sum the amounts per key and day over the overall date range, filling missing days with 0.

    The range runs from the first to the last day, across all keys, whose sums satisfy ``spanning``
    (by default any day). Days outside the range are dropped.
    """
    sum_exprs = [F.sum(name).alias(name) for name in amount_cols]
    daily_totals = checkpoint(events.groupBy(key, date_col).agg(*sum_exprs))
    qualifying_days = (
        daily_totals if spanning is None else daily_totals.filter(spanning)
    )
    date_range = qualifying_days.agg(
        sequence(F.min(date_col), F.max(date_col))
    ).scalar()
    date_spine = (
        daily_totals.select(key)
        .distinct()
        .withColumn("_days", date_range)
        .select(key, explode("_days").alias(date_col), lit(True).alias("_in_span"))
    )
    return (
        date_spine.unionByName(daily_totals, allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(F.max("_in_span").alias("_in_span"), *sum_exprs)
        .filter("_in_span")
        .select(key, date_col, *[zeroifnull(name).alias(name) for name in amount_cols])
    )


def running_total(amount: Column, key: str, period_col: str) -> Column:
    """Return the cumulative sum per key, up to and including the current period.

    Intended for daily or monthly series, where the calendar bounds the window partition size.
    """
    window = (
        Window.partitionBy(key)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window)

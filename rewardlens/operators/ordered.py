"""Running aggregates over ordered groups of any size.

A window partitioned by key sends each group to a single task, which does not scale to hot keys
such as a promotion account or a retry loop. These operators range-partition the rows by key *and*
sort order, splitting a large group into consecutive slices. Windows run within a slice, and a
table of at most two rows per slice carries each group's aggregates across slice boundaries.

``order_by`` names columns that sort ascending with nulls first. Rows that tie on all of them
cannot be split across slices, and their order is undefined. Null keys form their own group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rewardlens.functions.logic import all_of
from rewardlens.sources.scratch import checkpoint

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Measures = Mapping[str, Column] | None


class _SlicedWindows:
    """Range-partitioned rows, with window specs within a slice and across a group's slices."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        # Range bounds are sampled, so the slices must be checkpointed before they are read twice.
        partitioned = rows.repartitionByRange(*keys, *order_by)
        self.rows = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
        self.keys = list(keys)
        self.inside = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
        self.across = Window.partitionBy(*keys).orderBy(_SLICE)

    def at_the_cuts(self) -> DataFrame:
        """Return the rows of each slice's first and last group. Only these can span slices."""
        if not self.keys:
            return self.rows
        group_key = struct(*self.keys)
        bounds = self.rows.groupBy(_SLICE).agg(
            F.min(group_key).alias("_low"), F.max(group_key).alias("_high")
        )
        is_boundary = (group_key == col("_low")) | (group_key == col("_high"))
        return (
            self.rows.join(broadcast(bounds), _SLICE)
            .filter(is_boundary)
            .drop("_low", "_high")
        )

    def attach(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        """Left join a summary with one row per slice and boundary group. Other groups get nulls."""
        aliases = {name: f"_of_{name}" for name in (_SLICE, *self.keys)}
        condition = all_of(
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        )
        broadcast_summary = broadcast(summary.withColumnsRenamed(aliases))
        return rows.join(broadcast_summary, condition, "left").drop(*aliases.values())


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Measures = None,
    maxima: Measures = None,
    totals: Measures = None,
) -> DataFrame:
    """Add running aggregate columns, named by the keys of the three mappings.

    ``sums`` (initially 0) and ``maxima`` (initially null) cover the strictly preceding rows of
    the group. ``totals`` are sums over the whole group. A sum of ones gives a zero-based row
    number, and the maximum of a struct that starts with the sort columns gives the previous row.
    """
    slices = _SlicedWindows(rows, keys, order_by)
    agg_specs = (
        (sums, F.sum, _PRECEDING_FRAME, _null_safe_add),
        (maxima, F.max, _PRECEDING_FRAME, greatest),
        (totals, F.sum, _UNBOUNDED_FRAME, coalesce),
    )
    slice_aggs = []
    carry_cols = {}
    local_cols = {}
    combined_cols = {}
    for measures, aggregate, frame, combine in agg_specs:
        for name, value in (measures or {}).items():
            carry_name = f"_outside_{name}"
            slice_aggs.append(aggregate(value).alias(carry_name))
            carry_cols[carry_name] = aggregate(carry_name).over(
                slices.across.rowsBetween(*frame)
            )
            local_cols[name] = aggregate(value).over(slices.inside.rowsBetween(*frame))
            combined_cols[name] = combine(col(carry_name), col(name))

    summary = (
        slices.at_the_cuts()
        .groupBy(_SLICE, *keys)
        .agg(*slice_aggs)
        .withColumns(carry_cols)
    )
    result = slices.attach(slices.rows.withColumns(local_cols), summary)
    return result.withColumns(combined_cols).drop(_SLICE, *carry_cols)


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    *,
    sums: Measures = None,
    maxima: Measures = None,
) -> DataFrame:
    """Add to each probe row the sums and maxima of its key's events as of the probe's time.

    Both sides have the columns named by ``key`` and ``time_col``. Events at exactly the probe's
    time are included, and nulls never match. The sides are merged in time order rather than
    joined, so the cost for a key is the sum of its probe and event counts, not their product.
    """
    sums, maxima = sums or {}, maxima or {}
    event_aggs = (
        events.filter(isnotnull(key) & isnotnull(time_col))
        .groupBy(key, time_col)
        .agg(
            *[F.sum(value).alias(f"_event_{name}") for name, value in sums.items()],
            *[F.max(value).alias(f"_event_{name}") for name, value in maxima.items()],
        )
    )
    # The hash is null for events, so they sort first. It also lets tied probes span slices.
    tagged_probes = probes.withColumn("_probe", F.hash(*probes.columns))
    merged = with_running_aggregates(
        tagged_probes.unionByName(event_aggs, allowMissingColumns=True),
        [key],
        [time_col, "_probe"],
        sums={name: col(f"_event_{name}") for name in sums},
        maxima={name: col(f"_event_{name}") for name in maxima},
    )
    return merged.filter(isnotnull("_probe")).select(*probes.columns, *sums, *maxima)


def consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Run-length encode each group by ``state_cols``, treating nulls as equal.

    ``order_col`` must be unique within a group. The result has the keys, ``run_no`` from 1, the
    state columns, ``run_start`` (the run's first ``order_col`` value), ``next_start`` (null for
    the last run) and ``run_rows``.
    """
    slices = _SlicedWindows(
        rows.select(*keys, order_col, struct(*state_cols).alias("_state")),
        keys,
        [order_col],
    )

    def number_runs(df: DataFrame) -> DataFrame:
        is_run_start = ~col("_state").eqNullSafe(lag("_state").over(slices.inside))
        local_run_no = count_if("_starts").over(
            slices.inside.rowsBetween(*_CUMULATIVE_FRAME)
        )
        return df.withColumn("_starts", is_run_start).withColumn("_run", local_run_no)

    # A slice's first run continues the previous slice's last run if their states are equal.
    continues_run = (
        col("_opening").eqNullSafe(lag("_closing").over(slices.across)).cast("int")
    )
    new_run_count = F.sum(col("_runs") - col("_continues"))
    offsets = (
        number_runs(slices.at_the_cuts())
        .groupBy(_SLICE, *keys)
        .agg(
            F.max("_run").alias("_runs"),
            min_by("_state", order_col).alias("_opening"),
            max_by("_state", order_col).alias("_closing"),
        )
        .withColumn("_continues", continues_run)
        .select(
            _SLICE,
            *keys,
            (
                new_run_count.over(slices.across.rowsBetween(*_CUMULATIVE_FRAME))
                - col("_runs")
            ).alias("_by"),
        )
    )
    partial_runs = (
        number_runs(slices.rows)
        .groupBy(_SLICE, *keys, "_run", "_state")
        .agg(F.min(order_col).alias("_start"), count("*").alias("_rows"))
    )
    # Emit each partial run twice: for its own run, and to supply the previous run's next_start.
    exploded = slices.attach(partial_runs, offsets).withColumn(
        "_back", explode(lit([0, 1]))
    )
    is_own_run = col("_back") == 0
    run_no = (col("_run") + zeroifnull("_by") - col("_back")).alias("run_no")
    runs = (
        exploded.withColumn("run_no", run_no)
        .filter(col("run_no") > 0)
        .groupBy(*keys, "run_no")
        .agg(
            any_value(when(is_own_run, col("_state")), True).alias("_state"),
            F.min(when(is_own_run, col("_start"))).alias("run_start"),
            F.min(when(~is_own_run, col("_start"))).alias("next_start"),
            F.sum(when(is_own_run, col("_rows"))).alias("run_rows"),
        )
    )
    return runs.select(
        *keys, "run_no", "_state.*", "run_start", "next_start", "run_rows"
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and linearly interpolated percentiles per group, ignoring nulls.

    Spark's built-in ``percentile`` buffers a group's values in one task's memory. This ranks them
    in slices and selects the two values that each percentile lies between.
    """
    value_counts = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_times"))
    )
    frequency = col("_times")
    preceding_count = col("_before")
    ranked = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        sums={"_before": frequency},
        totals={"_all": frequency},
    )

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                (preceding_count <= position)
                & (position < preceding_count + frequency),
                col(value_col),
            )
        )

    percentiles = []
    for name, fraction in fractions.items():
        position = fraction * (col("_all") - 1)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        percentiles.append(
            (low + (high - low) * F.max(position - floor(position))).alias(name)
        )
    mean = F.sum(col(value_col).cast("double") * frequency) / F.sum(frequency)
    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("count"), mean.alias("mean"), *percentiles
    )

"""Equi-joins that stay balanced under key skew on either side.

None of them forces a broadcast of a side that grows with the data. Spark broadcasts tables it
finds small enough and shuffles the rest. The shuffle is protected from skew in three ways:

* Left rows that cannot match, such as those with a null key, are salted so that they do not
  all hash to one partition.
* Joining on the salt as well as the key gives each side its own shuffle, even when one was just
  grouped by that key. Adaptive query execution (AQE) needs this to split a skewed partition.
* AQE sees only input sizes, and cannot split the right side of a left join. ``lookup_all``
  counts both sides instead, and salts the keys that produce many row pairs.

A side that must be deduplicated first would be shuffled twice. ``plan_salt_grids`` avoids that by
computing the salts up front, so that duplicates can be dropped in the join's own shuffle.

Join keys have the same names on both sides. The result has the left columns first, in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from rewardlens.functions.logic import all_of, is_true
from rewardlens.functions.text import column
from rewardlens.operators.sieve import flag_candidates, keep_candidates
from rewardlens.operators.stacking import union_by_name

PAIRS_PER_SALT = 10_000
# Caps the broadcast list of hot keys. Any further key produces under a thousandth of all row
# pairs, and is joined without salting.
MOST_CROWDED_KEYS = 1_000
# More salts than this would only replicate rows without adding parallelism.
_SALTS_PER_PARTITION = 8

# The join key column used by ``plan_salt_grids``, and the salt columns of the left (probe) and
# right (replica) sides.
GRID_KEY = "_grid_key"
PROBE_SALT = "_visit"
REPLICA_SALT = "_dealt"


def join_evenly(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, semi or anti join whose skewed partitions AQE can split."""
    return _salted_join(rows, table, keys, how, _zero_salt(keys))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    only_if: Column | None = None,
) -> DataFrame:
    """Left join to a table with few rows per key.

    ``spread_by`` names the columns used to salt rows with a null key, and should vary among them.
    Rows for which ``only_if`` is not true are returned unmatched and are not shuffled.
    """
    if only_if is not None and not is_broadcastable(table):
        rows, should_join = shared(rows), is_true(only_if)
        joined = lookup(rows.filter(should_join), table, keys, spread_by=spread_by)
        return union_by_name([joined, rows.filter(~should_join)])
    return _salted_join(
        rows,
        table,
        keys,
        "left",
        _salt_or_scatter(_zero_salt(keys), keys, spread_by, only_if),
    )


def lookup_sparse(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Like ``lookup``, for when few rows match. The rest are read twice but not shuffled."""
    if is_broadcastable(table):
        return lookup(rows, table, [key])
    flagged = flag_candidates(rows, col(key), table.select(key), "_candidate")
    return lookup(flagged, table, [key], only_if=col("_candidate")).drop("_candidate")


def shared(rows: DataFrame) -> DataFrame:
    """Add a predicate pushdown barrier so that branches of one query can reuse the same shuffles.

    Spark would otherwise push each branch's filter below the upstream shuffles and run those once
    per branch. It pushes nothing past a filter on the partition id. The rows are unchanged.
    """
    return rows.filter(spark_partition_id() >= 0)


def lookup_all(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    counted: DataFrame | None = None,
    pairs_per_salt: int = PAIRS_PER_SALT,
    often_null: bool = False,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Left join to a table with any number of rows per key, returning one row per match.

    A hot key's cross product of left and right rows is split into a grid of salts. Each left row
    is replicated across one grid row, and each right row across one grid column. These are chosen
    by row hash (on the left, the hash of ``spread_by``), so duplicates stay co-located.
    ``counted`` may supply the left keys from a cheaper plan than ``rows``; it affects only load
    balancing. With ``often_null``, rows with a null key skip the shuffle, at the cost of reading
    ``rows`` twice.

    With ``grids`` from ``plan_salt_grids``, a side already partitioned by them is not reshuffled.
    """
    if grids is None and is_broadcastable(table):
        # A broadcast join does not shuffle the left rows, so no key is concentrated in one task.
        return lookup(rows, table, keys, spread_by=spread_by)
    keys = list(keys)
    has_key = all_of(isnotnull(key) for key in keys)
    table = table.filter(has_key).withColumn(
        "_hash", F.hash(*map(column, table.columns))
    )
    if grids is None:
        grids = _grids(
            rows if counted is None else counted, table, keys, pairs_per_salt
        )
    else:
        grids = grids.withColumnRenamed(GRID_KEY, *keys)
    null_key_dfs = []
    if often_null:
        rows = shared(rows)
        rows, null_key_dfs = rows.filter(has_key), [rows.filter(~has_key)]

    salted_right = (
        table
        if REPLICA_SALT in table.columns
        else replicate_by_salt(table, grids, keys, col("_hash"))
    )
    salted_left = (
        rows if PROBE_SALT in rows.columns else _visit(rows, grids, keys, spread_by)
    )
    joined = _salted_join(
        salted_left,
        salted_right.drop("_hash"),
        keys,
        "left",
        col(PROBE_SALT),
        col(REPLICA_SALT),
    )
    # A left row replicated across several salts matches under at least one, so drop its unmatched
    # replicas.
    result = joined.filter(isnotnull(REPLICA_SALT) | col("_only_visit"))
    return union_by_name([result, *null_key_dfs]).drop(
        PROBE_SALT, REPLICA_SALT, "_only_visit"
    )


def plan_salt_grids(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Plan salt grids for ``lookup_all`` from each side's single key column, duplicates included.

    AQE cannot split a join whose sides are already partitioned. A key that is frequent on one
    side therefore also gets a grid, even if it occurs once or not at all on the other.
    """
    all_keys = union_by_name(
        keys.toDF(GRID_KEY).withColumn("_is_left", lit(is_left))
        for keys, is_left in ((left_keys, True), (right_keys, False))
    ).filter(isnotnull(GRID_KEY))
    counts = [
        greatest(count_if(is_side), lit(1)).cast("double").alias(name)
        for name, is_side in (
            ("_lefts", col("_is_left")),
            ("_rights", ~col("_is_left")),
        )
    ]
    pair_count = col("_lefts") * col("_rights")
    digest = key_digest([GRID_KEY])

    def select_hottest(rows: DataFrame, key_col: str) -> DataFrame:
        hot_keys = (
            rows.groupBy(key_col).agg(*counts).filter(pair_count > PAIRS_PER_SALT)
        )
        return hot_keys.orderBy(desc(pair_count), key_col).limit(MOST_CROWDED_KEYS)

    hot_digests = select_hottest(
        all_keys.withColumn("_digest", digest), "_digest"
    ).select("_digest")
    sizes = select_hottest(
        all_keys.join(broadcast(hot_digests), digest == col("_digest")), GRID_KEY
    )
    return _size_grids(sizes, [GRID_KEY], PAIRS_PER_SALT)


def gather_left(rows: DataFrame, key: Column, grids: DataFrame) -> DataFrame:
    """Pre-partition and deduplicate the left side of a ``lookup_all``, adding ``GRID_KEY``."""
    salted = _visit(
        rows.withColumn(GRID_KEY, key), grids, [GRID_KEY], _all_columns(rows)
    )
    return _partition_by_salt(salted, PROBE_SALT)


def gather_right(table: DataFrame, key: Column, grids: DataFrame) -> DataFrame:
    """Like ``gather_left``, for the lookup table. Rows with a null key are dropped."""
    row_hash = F.hash(*_all_columns(table))
    return _partition_by_salt(
        replicate_by_salt(table.withColumn(GRID_KEY, key), grids, [GRID_KEY], row_hash),
        REPLICA_SALT,
    )


def replicate_by_salt(
    table: DataFrame, grids: DataFrame, keys: Sequence[str], row_hash: Column
) -> DataFrame:
    """Replicate each right row once per ``REPLICA_SALT`` in the grid column for its ``row_hash``.

    Rows with a null key are dropped.
    """
    keyed = table.filter(all_of(isnotnull(key) for key in keys))
    height, width = _grid_dimensions()
    return (
        _equi_join(keyed, broadcast(grids), keys)
        .withColumn(REPLICA_SALT, explode(sequence(lit(0), height - 1)))
        .withColumn(REPLICA_SALT, col(REPLICA_SALT) * width + pmod(row_hash, width))
        .drop("_high", "_wide")
    )


def _visit(
    rows: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Replicate each left row once per ``PROBE_SALT`` in its grid row."""
    height, width = _grid_dimensions()
    grid_row = pmod(F.hash(*(spread_by or _all_columns(rows))), height)
    salt = _salt_or_scatter(grid_row * width + col(PROBE_SALT), keys, spread_by)
    return (
        _equi_join(rows, broadcast(grids), keys)
        .withColumn(PROBE_SALT, explode(sequence(lit(0), width - 1)))
        .withColumns({PROBE_SALT: salt, "_only_visit": width == 1})
        .drop("_high", "_wide")
    )


def _partition_by_salt(rows: DataFrame, salt: str) -> DataFrame:
    """Partition by key and salt. Unlike ``repartition``, this deduplicates on the map side."""
    payload = struct(*_all_columns(rows.drop(GRID_KEY, salt)))
    grouped = rows.groupBy(GRID_KEY, salt).agg(collect_set(payload).alias("_rows"))
    return grouped.select(inline_outer("_rows"), GRID_KEY, salt)


def _all_columns(rows: DataFrame) -> list[Column]:
    return [column(name) for name in rows.columns]


def _grid_dimensions() -> tuple[Column, Column]:
    """Return the height and width of a row's salt grid, which is 1x1 unless its key is hot."""
    return coalesce("_high", lit(1)), coalesce("_wide", lit(1))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _grids(
    left: DataFrame, right: DataFrame, keys: list[str], pairs_per_salt: int
) -> DataFrame:
    """Return the hot keys, each with a ``_high`` by ``_wide`` salt grid of near-square cells.

    String keys are counted by their digests, which are cheaper to shuffle. Keys whose digests
    collide get the same grid, but only if they occur on the right side.
    """
    has_string_key = "string" in dict(right.select(*keys).dtypes).values()
    digest = key_digest(keys)
    group_exprs, group_cols = (
        ([digest.alias("_digest")], ["_digest"]) if has_string_key else (keys, keys)
    )
    all_keys = left.select(*group_exprs, lit(None).cast("int").alias("_hash")).union(
        right.select(*group_exprs, "_hash")
    )
    # Referencing the hash keeps the right side's plan the same as in the join, so it runs once.
    sizes = all_keys.groupBy(*group_cols).agg(
        count_if(isnull("_hash")).cast("double").alias("_lefts"),
        count("_hash").cast("double").alias("_rights"),
        F.max("_hash").alias("_hash"),
    )
    left_count = col("_lefts")
    right_count = col("_rights")
    grids = (
        sizes.filter((right_count > 1) & (left_count * right_count > pairs_per_salt))
        .orderBy(desc(left_count * right_count), "_hash", *group_cols)
        .limit(MOST_CROWDED_KEYS)
        .transform(_size_grids, group_cols, pairs_per_salt)
    )
    if not has_string_key:
        return grids
    return (
        right.join(broadcast(grids), digest == col("_digest"))
        .groupBy(*keys, "_high", "_wide")
        .agg(F.max("_hash").alias("_hash"))
        .orderBy(desc(col("_high") * col("_wide")), "_hash", *keys)
        .limit(MOST_CROWDED_KEYS)
        .drop("_hash")
    )


def _size_grids(
    sizes: DataFrame, keys: Sequence[str], pairs_per_salt: int
) -> DataFrame:
    """Compute each key's grid dimensions from its ``_lefts`` and ``_rights`` row counts."""
    left_count = col("_lefts")
    right_count = col("_rights")
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(
        left_count * right_count / pairs_per_salt,
        lit(_SALTS_PER_PARTITION * num_partitions),
    )
    width = ceil(
        least(sqrt(num_salts * right_count / left_count), num_salts, right_count)
    )
    return sizes.select(
        *keys,
        ceil(num_salts / width).cast("int").alias("_high"),
        width.cast("int").alias("_wide"),
    )


def key_digest(keys: Sequence[str]) -> Column:
    """Return a 32-bit hash of the key for counting. Callers must tolerate collisions."""
    return F.hash(*[col(key).cast("string") for key in keys])


def flag_matches(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    flag: str,
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add a boolean column for whether the row's key is in the table, without duplicating rows."""
    distinct_keys = table.groupBy(*keys).agg(lit(True).alias(flag))
    return lookup(rows, distinct_keys, keys, spread_by=spread_by).withColumn(
        flag, isnotnull(flag)
    )


def keep_keys(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Return the rows whose key expression occurs in the single column of ``wanted``."""
    keyed = rows.withColumn("_key", key)
    wanted = wanted.toDF("_key").distinct()
    if not is_broadcastable(wanted):
        keyed = keep_candidates(keyed, col("_key"), wanted)
    return join_evenly(keyed, wanted, ["_key"], "semi").drop("_key")


def _zero_salt(keys: Sequence[str]) -> Column:
    # A literal zero would be constant-folded out of the join keys.
    return pmod(F.hash(*keys), 1)


def _salt_or_scatter(
    salt: Column,
    keys: Sequence[str],
    spread_by: Sequence[str],
    only_if: Column | None = None,
) -> Column:
    """Return ``salt`` for rows that can match, otherwise a negative hash that no right row has."""
    conditions = [isnotnull(key) for key in keys] + (
        [] if only_if is None else [only_if]
    )
    return when(all_of(conditions), salt).otherwise(
        F.hash(*keys, *spread_by).bitwiseOR(-(2**31))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_salt: Column,
    right_salt: Column | None = None,
) -> DataFrame:
    if right_salt is None:
        right_salt = _zero_salt([f"_right_{key}" for key in keys])
    return _equi_join(left, right, keys, how, left_salt == right_salt)


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *extra_conditions: Column,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases),
        all_of([*key_conditions, *extra_conditions]),
        how,
    )
    return joined.drop(*aliases.values())

"""Deduplication and top-N row selection. Nulls compare as equal throughout.

Each operator reduces rows before the shuffle, either by partial aggregation or by the per-task
window group limit that Spark plans for a ranking window followed by a filter. A heavily skewed
key therefore reaches its reducer as a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    isnull,
    struct,
    when,
)

from rewardlens.functions.text import column
from rewardlens.operators.joins import (
    REPLICA_SALT,
    GRID_KEY,
    MOST_CROWDED_KEYS,
    replicate_by_salt,
    key_digest,
)

# A key with more rows than this is a hot key, and its tied rows are salted across tasks.
CROWDED_ROWS = 10_000

_ROW_NUMBER = "_place"


def deduplicate_ignoring_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows that differ only in a surrogate id, keeping the smallest id."""
    payload_cols = [column(name) for name in rows.columns if name != id_col]
    deduplicated = rows.groupBy(*payload_cols).agg(F.min(id_col).alias(id_col))
    return deduplicated.select(*map(column, rows.columns))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    place: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the column named by ``place``.

    Spark limits per task only up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(place, row_number).filter(col(place) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(rows, keys, order_by, 1, _ROW_NUMBER).drop(_ROW_NUMBER)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str | None = None,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Return the latest rows per key, including ties. Null times rank last.

    Rows are ranked, so each task shuffles only its own latest rows for a key. A window would send
    all of a key's tied rows to one task, so a hot key is filtered by its maximum time instead,
    and its rows are salted into separate window partitions.

    If ``id_col`` is given, rows that differ only in that surrogate id are deduplicated as in
    ``deduplicate_ignoring_id``. Ranking already co-locates them, so only hot keys need an extra
    shuffle.

    If a join's salt ``grids`` are given, rows are first replicated by salt and then ranked in the
    partitioning that the join needs. Rows with a null key are dropped, since they cannot match.
    """
    # Wrapping the keys in a struct makes the comparison null-safe.
    hot_keys = broadcast(_find_hot_keys(rows, keys, time_col, grids))
    flagged = rows.join(hot_keys, struct(*keys) == col("_crowded"), "left")
    is_regular_key = isnull("_crowded")
    payload_cols = [column(name) for name in rows.columns if name != id_col]
    salt = when(is_regular_key, 0).otherwise(F.hash(*payload_cols))
    is_hot_latest = ~is_regular_key & col(time_col).eqNullSafe(col("_latest"))

    def filter_and_salt(condition: Column) -> DataFrame:
        return flagged.filter(condition).select(
            *map(column, rows.columns), salt.alias("_salt")
        )

    if id_col:
        # Duplicates share a salt, so deduplicate hot keys before the window shuffle.
        salted = filter_and_salt(is_regular_key).union(
            deduplicate_ignoring_id(filter_and_salt(is_hot_latest), id_col)
        )
    else:
        salted = filter_and_salt(is_regular_key | is_hot_latest)
    salt_col = "_salt"
    if grids is not None:
        # Rows that must be ranked together share a salt, so they get the same replica salts.
        salted = replicate_by_salt(salted, grids, keys, col("_salt")).drop("_salt")
        salt_col = REPLICA_SALT
    rank = F.rank().over(
        Window.partitionBy(*keys, salt_col).orderBy(desc_nulls_last(time_col))
    )
    latest = (
        salted.withColumn(_ROW_NUMBER, rank)
        .filter(col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )
    return (deduplicate_ignoring_id(latest, id_col) if id_col else latest).drop("_salt")


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], time_col: str, grids: DataFrame | None
) -> DataFrame:
    """Return a bounded list of hot keys (``_crowded``) with their maximum times (``_latest``).

    If ``grids`` is given, only its keys are considered: planning it has already counted every
    key, and only a key with a grid can be salted.
    """

    def select_hottest(counts: DataFrame, key_col: str) -> DataFrame:
        hot_keys = counts.filter(col("_rows") > CROWDED_ROWS)
        return (
            hot_keys.orderBy(desc("_rows"), key_col)
            .limit(MOST_CROWDED_KEYS)
            .drop("_rows")
        )

    digest = key_digest(keys)
    row_count = F.count("*").alias("_rows")
    if grids is None:
        hot_digests = select_hottest(
            rows.groupBy(digest.alias("_digest")).agg(row_count), "_digest"
        )
    else:
        hot_digests = grids.select(key_digest([GRID_KEY]).alias("_digest"))
    candidates = rows.join(broadcast(hot_digests), digest == col("_digest"), "semi")
    by_key = candidates.groupBy(struct(*keys).alias("_crowded"))
    return select_hottest(
        by_key.agg(row_count, F.max(time_col).alias("_latest")), "_crowded"
    )

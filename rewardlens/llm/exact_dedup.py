"""Exact deduplication of a stream of Parquet files, with state that never expires.

The state is a streaming aggregation in RocksDB, keyed by text digest. It stores no text: only a
count, the id of the retained row, and row *locators* (a file and a row number within it). When a
digest repeats, both texts are fetched by locator and compared byte for byte, so a hash collision
cannot merge different texts. Duplicates are pre-aggregated before the shuffle, so even a heavily
skewed text reaches the state store as one row per task.

Texts are read only from files that contain a digest match, and no other text is shuffled. Input
files must not be moved or modified, since the locators point into them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from rewardlens.functions.text import column
from rewardlens.llm.corpus import materialize, text_or_empty
from rewardlens.llm.selection import (
    LOCATOR_TYPE,
    row_locator,
    get_parquet_path,
    select_by_locators,
)
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources import folders
from rewardlens.sources.scratch import Workspace, new_scratch_path
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.sources.streams import NO_FILE_AGE_LIMIT
from rewardlens.streaming.runner import with_materialized_batch, start

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch.
BYTES_PER_BATCH = 1 << 40

_ROW_REF_TYPE = f"struct<doc_id: bigint, locator: {LOCATOR_TYPE}>"
# ``variant`` holds a row's text only if it differs from the first text seen with that digest.
_OCCURRENCE_COLUMNS = {"digest": "string", "row": _ROW_REF_TYPE, "variant": "string"}
_GROUP_COLUMNS = {"digest": "string", "group_size": "bigint", "keeper": _ROW_REF_TYPE}


class Deduplicator:
    """Groups identical texts in a Parquet file or directory, storing its state under ``path``.

    Each group retains the row with the largest id, with null ids sorting lowest. Ties, such as
    fully duplicated rows, go to the last row in file order, so exactly one row per group is kept.
    Null texts are treated as empty, and texts are compared in full regardless of length. Empty
    input gives an empty result. Other columns, whatever their names, are only passed through by
    ``documents``. The directory may be partitioned, and files are processed regardless of age.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        path: str,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        digest: Callable[[Column], Column] = lambda text: sha2(text, 256),
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.path = str(path)
        self._id_col = id_col
        self._text_col = text_col
        self._digest = digest
        self._schema = spark.read.parquet(self.source).schema
        self._sightings = BatchTable(
            spark, folders.child(path, "sightings"), _OCCURRENCE_COLUMNS
        )
        self._groups = KeyedTable(
            spark, folders.child(path, "groups"), _GROUP_COLUMNS, ["digest"]
        )

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Ingest new files, once or at an interval, resuming from the last checkpoint."""
        read_schema = (
            self._rows().select(column(self._id_col), column(self._text_col)).schema
        )
        reader = self.spark.readStream.schema(read_schema).options(**NO_FILE_AGE_LIMIT)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        stream_df = reader.parquet(_to_streaming_path(self.spark, self.source))
        row_ref = struct(
            column(self._id_col).cast("long").alias("doc_id"),
            row_locator(stream_df).alias("locator"),
        )
        incoming_df = stream_df.select(
            self._digest(text_or_empty(self._text_col)).cast("string").alias("digest"),
            row_ref.alias("row"),
        )
        occurrence = struct("seen_at", "row.locator")
        state_df = (
            incoming_df.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(
                count("*").alias("group_size"),
                F.max("row").alias("keeper"),
                F.min(occurrence)["locator"].alias("first"),
            )
        )
        batch_handler = with_materialized_batch(self.spark, self._record)
        return start(
            union_by_name([incoming_df, state_df]),
            self.path,
            batch_handler,
            trigger_interval,
        )

    def catch_up(self) -> "Deduplicator":
        """Process all available files and block until finished."""
        self.start().awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return every ingested row with its ``keep_id``, ``group_size`` and ``kept`` flag."""
        occurrences_df = self._sightings.read()
        groups_df = self._groups.read()
        # The state cannot distinguish texts with colliding digests, so regroup those rows.
        collisions_df = (
            occurrences_df.filter("variant IS NOT NULL").select("digest").distinct()
        )
        join_key = struct("digest", "variant").alias("key")
        if not collisions_df.isEmpty():
            regrouped_df = (
                join_evenly(occurrences_df, collisions_df, ["digest"], "semi")
                .groupBy("digest", "variant")
                .agg(count("*").alias("group_size"), F.max("row").alias("keeper"))
            )
            groups_df = union_by_name(
                [
                    join_evenly(groups_df, collisions_df, ["digest"], "anti"),
                    regrouped_df,
                ]
            )
        else:
            groups_df = groups_df.withColumn("variant", lit(None).cast("string"))
        joined_df = lookup(
            occurrences_df.select("*", join_key),
            groups_df.select(join_key, "group_size", "keeper"),
            ["key"],
        )
        return joined_df.select(
            "row.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("row.locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "row.locator",
        )

    def documents(self) -> DataFrame:
        """Return the deduplicated rows with all columns, excluding files not yet ingested."""
        return select_by_locators(
            self._rows(), self.verdicts().filter("kept").select("locator")
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.source)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter("row IS NOT NULL").select(
            "digest", "row", "row.locator"
        )
        state_df = batch_df.filter("row IS NULL")
        duplicate_digests_df = state_df.filter("group_size > 1").select(
            "digest", "first"
        )
        matches_df = join_evenly(incoming_df, duplicate_digests_df, ["digest"]).filter(
            "locator != first"
        )
        with Workspace(self.spark):
            variants_df = materialize(
                self._differing(materialize(matches_df.select("locator", "first")).rows)
            ).rows
            self._groups.write(state_df, batch_id)
            self._sightings.write(
                lookup(incoming_df, variants_df, ["locator"]), batch_id
            )

    def _differing(self, pairs_df: DataFrame) -> DataFrame:
        """Return the ``locator`` and text (``variant``) of rows that differ from their ``first``."""
        source_df = self._rows()
        texts_df = select_by_locators(
            source_df.select(
                row_locator(source_df).alias("locator"),
                text_or_empty(self._text_col).alias("variant"),
            ),
            pairs_df.select(explode(array("locator", "first"))),
        )
        originals_df = texts_df.toDF("first", "original")
        joined_df = join_evenly(
            join_evenly(pairs_df, texts_df, ["locator"]), originals_df, ["first"]
        )
        return joined_df.filter("variant != original").select("locator", "variant")


def deduplicate_exact(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct text in any DataFrame, following the ``Deduplicator`` rules.

    A Parquet table is streamed in place; any other input is materialized first.
    """
    spark = docs.sparkSession
    source = get_parquet_path(docs) or get_parquet_path(materialize(docs).rows)
    deduplicator = Deduplicator(
        spark,
        source,
        new_scratch_path(spark, "dedup"),
        id_col=id_col,
        text_col=text_col,
    )
    return deduplicator.catch_up().documents()


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since streams accept only directories and globs."""
    file_system, resolved_path = folders.resolve_path(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if file_system.isFile(resolved_path) else path

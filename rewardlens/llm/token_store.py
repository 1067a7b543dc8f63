"""On-disk storage for token ids, in document order, with each shard compressed using Re-Pair.

A store is a directory with two Parquet tables. Each row of ``shards`` holds consecutive documents:
their ids, their lengths and the grammar that encodes their tokens. ``index`` holds the starting
token offset of each write partition. It is written last, so a store without it is incomplete.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64, zeroifnull
from tokenizers import Tokenizer

from rewardlens.llm.arrays import (
    as_text,
    binary,
    flatten_column,
    lists,
    lengths_to_offsets,
    split_batches,
)
from rewardlens.llm.corpus import with_package_shipped, select_id_and_text
from rewardlens.llm.grammar import Grammar, compress
from rewardlens.llm.selection import ensure_locatable, row_locator
from rewardlens.llm.vocabulary import (
    ChunkCache,
    build_delimiter_mask,
    broadcast_tokenizer,
    find_word_ends,
)
from rewardlens.sources import folders

SHARD_TOKENS = 1 << 18

# Each batch of text is compared against the whole cache, so fewer, larger batches are cheaper.
_CHUNK_BYTES = 6 << 20
# The tokenizers library is fastest on small batches of short texts.
_CHUNKS_PER_TEXT, _TEXTS_PER_CALL = 32, 8
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_id long, last_id long, "
    "doc_ids array<long>, lengths array<long>, grammar binary"
)
_INDEX_SCHEMA = "part int, part_start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode the texts with the ``tokenizers`` library, append ``end_id`` to each, and store them.

    The output directory must be new. Null ids sort first, and rows with the same id are all stored,
    in an order determined by their texts. A null or empty text is stored as just the end id.
    Documents are never split, so a very long one produces a large shard. Empty input gives an empty
    store. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        text_batches = split_batches(batches, _CHUNK_BYTES)
        encoded = (
            (batch["doc_id"], encoder.encode(batch["text"])) for batch in text_batches
        )
        return _shards(encoded, end_id, shard_tokens)

    # Break ties by row location so that rows with the same id and text can span range partitions.
    texts = ensure_locatable(select_id_and_text(docs, id_col, text_col))
    sort_keys = ["doc_id", xxhash64("text"), "place"]
    partitioned = texts.withColumn(
        "place", F.hash(row_locator(texts))
    ).repartitionByRange(*sort_keys)
    shards = with_package_shipped(
        partitioned.sortWithinPartitions(*sort_keys)
    ).mapInArrow(encode_partition, _SHARD_SCHEMA)
    shards.write.parquet(folders.child(path, "shards"))

    # The unpartitioned window is safe because it sees at most one row per write partition.
    part_sizes = (
        _table(spark, path, "shards", _SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = part_sizes.select(
        "part", zeroifnull(F.sum("n").over(preceding)).alias("part_start")
    )
    index.write.parquet(folders.child(path, "index"))


def read_tokens(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    ``id_range`` is an inclusive range of document ids; only overlapping shards are read, and only
    the matching slice of each is decompressed. With ``packed``, the token ids are returned as a
    binary value of little-endian 32-bit integers instead of an array.
    """
    shards = _table(spark, path, "shards", _SHARD_SCHEMA)
    if id_range:
        shards = shards.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    index = broadcast(_table(spark, path, "index", _INDEX_SCHEMA))
    indexed_shards = shards.join(index, "part").selectExpr(
        "part_start + start_in_part AS start", "doc_ids", "lengths", "grammar"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, grammar_bytes in zip(*batch.columns):
                first, stop = _find_row_range(doc_ids.values, id_range)
                offsets = lengths_to_offsets(lengths.values.to_numpy())[
                    first : stop + 1
                ]
                token_ids = Grammar.from_bytes(grammar_bytes.as_py()).expand(
                    offsets[0], offsets[-1]
                )
                build_column = binary if packed else lists
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[first:stop],
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": build_column(
                            token_ids.astype("<i4"), offsets - offsets[0]
                        ),
                    }
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return with_package_shipped(indexed_shards).mapInArrow(read_shards, schema)


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folders.child(path, name))


def _find_row_range(
    doc_ids: pa.Array, id_range: tuple[int, int] | None
) -> tuple[int, int]:
    if not id_range:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    first = np.searchsorted(non_null_ids, id_range[0])
    stop = np.searchsorted(non_null_ids, id_range[1], "right")
    return doc_ids.null_count + first, doc_ids.null_count + max(first, stop)


def _shards(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]], end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch of documents into shards of roughly equal token count and compress them."""
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for doc_ids, token_ids in encoded:
        tokens = np.insert(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], end_id
        )
        offsets = token_ids.offsets.to_numpy() + np.arange(len(token_ids) + 1)
        target_offsets = np.linspace(
            0, len(tokens), 1 + max(round(len(tokens) / shard_tokens), 1)
        )
        boundaries = np.unique(np.searchsorted(offsets, target_offsets))
        for first, stop in zip(boundaries, boundaries[1:]):
            token_slice = tokens[offsets[first] : offsets[stop]]
            id_bounds = pc.min_max(doc_ids[first:stop])
            list_offsets = np.array([0, stop - first])
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "start_in_part": [tokens_written],
                    "n_tokens": [len(token_slice)],
                    "first_id": pa.array([id_bounds["min"]], pa.int64()),
                    "last_id": pa.array([id_bounds["max"]], pa.int64()),
                    "doc_ids": lists(doc_ids[first:stop], list_offsets),
                    "lengths": lists(np.diff(offsets[first : stop + 1]), list_offsets),
                    "grammar": [compress(token_slice).to_bytes()],
                }
            )
            tokens_written += len(token_slice)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> ChunkCache:
    """Return this Python worker's encoder, reused so that all its tasks share one chunk cache."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Each task has only one core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = {
        token_id: token.content
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    delimiter_mask = build_delimiter_mask(added_tokens.values())
    # Byte length of each token id: one byte per character, except for added tokens.
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token_id: len(token.encode()) for token_id, token in added_tokens.items()
    }
    token_bytes = np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
        np.int64
    )

    def encode_chunks(chunks: pa.StringArray) -> pa.ListArray:
        # One call per chunk is slow, so concatenate chunks where the tokenizer would split anyway.
        data, offsets = flatten_column(chunks)
        is_text_boundary = ~find_word_ends(data, delimiter_mask)[offsets]
        is_text_boundary[::_CHUNKS_PER_TEXT] = True
        texts = as_text(binary(data, offsets[is_text_boundary])).to_pylist()
        id_buffer = array("i")
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                id_buffer.fromlist(encoding.ids)
        token_ids = np.array(id_buffer, np.int32)
        return lists(
            token_ids,
            np.searchsorted(lengths_to_offsets(token_bytes[token_ids]), offsets),
        )

    return ChunkCache(encode_chunks, delimiter_mask)

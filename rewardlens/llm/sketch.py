"""A count-min sketch of all word windows in a corpus (Cormode and Muthukrishnan, 2005).

Distinguishing repeated windows from unique ones takes several counters per window, so the sketch
grows with the corpus and cannot fit on one machine. It is therefore sharded by window hash.
Each block of documents builds a sparse partial sketch; each shard merges its partial sketches into
dense rows of counters and reports back to every block which of its windows may be repeated.

Counts are never underestimated. Only four bytes and a count are shuffled per distinct window in a
block, so a passage shared by all documents costs one entry per block. An ``Exchange`` routes the
entries both ways, so a block writes and reads a bounded number of rows regardless of shard count.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from rewardlens.llm.corpus import with_package_shipped, materialize
from rewardlens.llm.exchange import FAN_OUT, Exchange

BLOCK_BYTES = 3 << 20
# Sized so that each shard counts about a million windows.
BLOCKS_PER_SHARD = 2
COUNTERS_PER_KEY = 8

# One odd multiplier for each row of counters.
_ROW_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


class DocumentBlocks:
    """Rows with a ``doc_id`` and ``text``, hash-partitioned into blocks that each fit in one task.

    Blocks are assigned by id and text, so they are stable across passes and task retries, and no
    single source or group of duplicates can skew a block. If more than a block's worth of rows
    share both id and text (e.g. duplicates without ids), all rows are first given a unique id and
    materialized.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ):
        row_hash = xxhash64("doc_id", "text")
        row_bytes = octet_length("text") + 8
        group_sizes = docs.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("bytes"), count("*").alias("n")
        )
        total_bytes, max_duplicate_bytes = group_sizes.agg(
            zeroifnull(F.sum("bytes")), zeroifnull(F.max(expr("bytes - bytes / n")))
        ).first()
        keyed_docs = docs
        if max_duplicate_bytes > block_bytes:
            keyed_docs = materialize(
                docs.withColumn("serial", monotonically_increasing_id())
            ).rows
            row_hash = xxhash64("serial")

        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(math.ceil(total_bytes / block_bytes), num_partitions)
        self.shards = max(
            math.ceil(total_bytes / block_bytes / BLOCKS_PER_SHARD), num_partitions
        )
        self._fan_out = fan_out
        block_id = pmod(row_hash, self.count).cast("int").alias("block")
        self._rows = with_package_shipped(keyed_docs).select(*docs.columns, block_id)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self._rows.groupBy("block").applyInArrow(func, schema)

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with the ``messages`` whose ``target`` it is."""
        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("target"))
        return cogrouped.applyInArrow(func, schema)

    def exchanges(
        self,
        request_dtypes: Mapping[str, DTypeLike],
        response_dtypes: Mapping[str, DTypeLike],
    ) -> tuple[Exchange, Exchange]:
        """Create the block-to-shard and shard-to-block exchanges for the given record fields."""
        return (
            Exchange(self.count, self.shards, request_dtypes, self._fan_out),
            Exchange(self.shards, self.count, response_dtypes, self._fan_out),
        )


class FrequencyEstimates:
    """The merged sketch's count estimates for one block. Equal hashes get equal estimates."""

    def __init__(
        self, num_shards: int, senders: np.ndarray, responses: Mapping[str, np.ndarray]
    ):
        codes = senders.astype(np.uint64) << np.uint64(32) | responses["keys"]
        self._codes = np.append(codes, np.iinfo(np.uint64).max)
        self._counts = np.append(responses["counts"], np.uint16(1))
        self._shards = num_shards

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate each hash's count: 1 if it is unique in the corpus, more if it may be repeated."""
        codes = _codes(hashes, self._shards)
        low_bits_mask = np.uint64((1 << 22) - 1)
        prefilter = np.zeros(1 << 22, bool)
        prefilter[self._codes & low_bits_mask] = True
        candidates = np.flatnonzero(prefilter[codes & low_bits_mask])
        indices = np.searchsorted(self._codes, codes[candidates])
        counts = np.ones(len(hashes), np.uint16)
        counts[candidates] = np.where(
            self._codes[indices] == codes[candidates], self._counts[indices], 1
        )
        return counts


def apply_with_estimates(
    blocks: DocumentBlocks,
    hash_func: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, FrequencyEstimates], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the 64-bit hashes from ``hash_func``, then apply ``func`` to each block and its estimates."""
    num_shards = blocks.shards
    requests, responses = blocks.exchanges(
        {"keys": np.uint32, "counts": np.uint8},
        {"keys": np.uint32, "counts": np.uint16},
    )

    def sketch_block(block: pa.Table) -> pa.Table:
        codes, counts = np.unique(
            _codes(hash_func(block), num_shards), return_counts=True
        )
        sender = block["block"][0].as_py()
        counts = np.minimum(counts, 255)
        return requests.post(sender, codes >> np.uint64(32), keys=codes, counts=counts)

    def merge_shard(messages: pa.Table) -> pa.Table:
        shard, (senders, entries) = messages["target"][0].as_py(), requests.open(
            messages
        )
        keys = entries["keys"]
        counts = _count_min_estimates(**entries)
        repeated = np.flatnonzero(counts > 1)
        return responses.post(
            shard, senders[repeated], keys=keys[repeated], counts=counts[repeated]
        )

    def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        return func(block, FrequencyEstimates(num_shards, *responses.open(messages)))

    by_shard = requests.deliver(blocks.apply(sketch_block, requests.schema)).groupBy(
        "target"
    )
    repeats = materialize(
        responses.deliver(by_shard.applyInArrow(merge_shard, responses.schema))
    ).rows
    return blocks.apply_with(repeats, process_block, schema)


def _codes(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each hash's shard id into the high 32 bits and its in-shard key into the low 32 bits."""
    shift = np.uint64(32)
    return (hashes >> shift) * np.uint64(
        num_shards
    ) >> shift << shift | hashes & np.uint64(0xFFFFFFFF)


def _count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the per-block counts into rows of counters and return each key's minimum counter."""
    counts = counts.astype(np.uint32)
    bits = min((COUNTERS_PER_KEY * len(keys)).bit_length(), 23)
    estimates = np.full(len(keys), np.iinfo(np.uint16).max, np.uint32)
    for multiplier in _ROW_HASH_MULTIPLIERS:
        buckets = keys * multiplier >> np.uint32(32 - bits)
        counters = np.zeros(1 << bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates

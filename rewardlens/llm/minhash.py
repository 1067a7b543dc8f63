"""Group near-duplicate documents by joining their MinHash signatures on each coordinate.

Two sets agree in a signature coordinate with probability equal to their Jaccard similarity
(Broder, 1997). Each distinct text is indexed by all its coordinate-value pairs, its *tokens*.
Texts that collide in enough posting lists *match*; a match verified on the full sets is a link.

1. Count the posting lists across the cluster. Matching texts share one of their rarest lists (their
   *prefix*), so the long lists caused by common passages generate no candidates.
2. Key each list by its smallest node, its *hub*, which co-locates lists with similar members. The
   first pass sends each text to only one of its hubs, which connects most near-duplicates.
3. Send texts to the hubs of all prefix lists that still span several components, with only their
   tokens. Only those that match another component there are shuffled again with their full text.

See ``collisions`` for how collisions are counted. Skewed hubs are split into tiles, and tasks emit
only links that merge components, so a large group is never expanded into all of its pairs.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from rewardlens.llm import linking
from rewardlens.llm.arrays import lists, lengths_to_offsets, split_batches, splitmix64
from rewardlens.llm.collisions import InvertedLists, connect_matches
from rewardlens.llm.corpus import (
    with_package_shipped,
    select_id_and_text,
    materialize,
    text_hash,
)
from rewardlens.llm.selection import (
    LOCATOR_TYPE,
    ensure_locatable,
    row_locator,
    select_by_locators,
)
from rewardlens.llm.shingles import Shingles, shingle_set
from rewardlens.operators.joins import join_evenly, lookup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 128
# Maximum false-negative probability for a pair exactly at the similarity threshold.
MAX_MISS_PROBABILITY = 1e-9
# Approximate number of shingles per tile.
TILE_SHINGLES = 200_000

# Bytes of text to hash at a time, small enough to keep the hashes in the CPU cache.
_CHUNK_BYTES = 1 << 19


def minhash_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    coordinates: int = COORDINATES,
    miss_chance: float = MAX_MISS_PROBABILITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``n_shingles`` and its duplicate group's ``component_id`` and ``group_size``.

    A document's shingles are its distinct ``width``-word n-grams with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``.
    There are no false positives, and a link is missed with probability at most ``miss_chance``. The
    component id is the smallest id in the connected component, and its row is flagged as ``kept``.

    Null and empty texts have no shingles and are never linked. Texts are never truncated. Rows that
    share an id are separate documents, distinguished by ``text_hash``; duplicate rows are linked and
    get the same result. Null ids sort last. The output has one row per input row, so empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """
    threshold = match_threshold(coordinates, percent, miss_chance)
    texts = ensure_locatable(select_id_and_text(docs, id_col, text_col))
    texts = texts.withColumn("locator", row_locator(texts))
    hash_cols = {"text_hash": text_hash("text"), "digest": unhex(sha2("text", 256))}
    rows = materialize(texts.withColumns(hash_cols).drop("text")).rows
    distinct_texts = materialize(
        rows.groupBy("digest").agg(F.min("locator").alias("locator"))
    ).rows

    signatures = _compute_signatures(
        select_by_locators(texts, distinct_texts.select("locator")), width, coordinates
    )
    signatures = materialize(
        signatures.withColumn("node", monotonically_increasing_id())
    ).rows
    components = _MinHashJoin(
        signatures, texts, threshold, width, percent, tile_shingles
    ).components()

    digest_groups = join_evenly(distinct_texts, signatures.drop("tokens"), ["locator"])
    group = when(col("size") > 0, linking.label()).alias("group")
    digest_groups = lookup(digest_groups, components, ["node"]).select(
        "digest", "size", group
    )
    members = join_evenly(rows.drop("locator"), digest_groups, ["digest"]).drop(
        "digest"
    )
    return linking.with_group_representative(members).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "group_size",
        "kept",
        "text_hash",
    )


def match_threshold(coordinates: int, percent: int, miss_chance: float) -> int:
    """Return the highest collision threshold whose exact binomial tail is within ``miss_chance``."""
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    scaled_pmf = (
        math.comb(coordinates, k) * percent**k * (100 - percent) ** (coordinates - k)
        for k in range(coordinates)
    )
    threshold = sum(
        tail / 100**coordinates <= miss_chance for tail in accumulate(scaled_pmf)
    )
    if not threshold:
        raise ValueError(
            "so low a similarity needs more coordinates or a greater miss chance"
        )
    return threshold


def compute_minhash(shingles: Shingles, coordinates: int) -> pa.ListArray:
    """Return each row's MinHash tokens, one per coordinate, from its minimum permuted shingle hash."""
    non_empty = np.diff(shingles.offsets) > 0
    starts = shingles.offsets[:-1][non_empty]
    permuted = np.empty_like(shingles.hashes)
    multipliers = splitmix64(
        np.arange(1, coordinates + 1, dtype=np.uint64)
    ) | np.uint64(1)
    min_hashes = np.empty((coordinates, len(starts)), np.uint64)
    for coordinate, multiplier in enumerate(multipliers):
        np.multiply(shingles.hashes, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=min_hashes[coordinate])
    tokens = (min_hashes.T ^ multipliers).ravel().view(np.int64)
    return lists(tokens, lengths_to_offsets(coordinates * non_empty))


def _compute_signatures(texts: DataFrame, width: int, coordinates: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            shingles = Shingles(batch["text"], width)
            columns = {
                "size": np.diff(shingles.offsets),
                "tokens": compute_minhash(shingles, coordinates),
            }
            yield pa.record_batch({"locator": batch["locator"]} | columns)

    input_df = with_package_shipped(
        texts.select(col("locator").cast(LOCATOR_TYPE), "text")
    )
    return input_df.mapInArrow(
        hash_batches, f"locator {LOCATOR_TYPE}, size long, tokens array<long>"
    )


class _MinHashJoin:
    """MinHash self-join of the distinct texts, each identified by its ``node``."""

    def __init__(
        self,
        signatures: DataFrame,
        texts: DataFrame,
        threshold: int,
        width: int,
        percent: int,
        capacity: int,
    ):
        self._test = (threshold, width, percent)
        self._capacity = capacity
        postings = signatures.select("node", explode("tokens").alias("token"))
        token_counts = postings.groupBy("token").agg(
            count("*").alias("n"), F.min("node").alias("hub")
        )
        shared_postings = join_evenly(
            postings, materialize(token_counts.filter("n > 1")).rows, ["token"]
        )
        sorted_lists = sort_array(collect_list(struct("n", "token", "hub"))).alias(
            "lists"
        )
        candidates = (
            shared_postings.groupBy("node")
            .agg(sorted_lists)
            .filter(F.size("lists") >= threshold)
        )
        self._hopeful = materialize(
            join_evenly(candidates, signatures.drop("tokens"), ["node"]).select(
                "node",
                "locator",
                linking.set_weight("size", capacity),
                col("lists.token").alias("tokens"),
                F.slice("lists", 1, F.size("lists") - threshold + 1).alias("prefix"),
            )
        ).rows
        candidate_texts = select_by_locators(
            texts.drop("doc_id"), self._hopeful.select("locator")
        )
        candidate_tokens = self._hopeful.select("locator", "node", "tokens")
        self._members = materialize(
            join_evenly(candidate_texts, candidate_tokens, ["locator"]).drop("locator")
        ).rows

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` that has at least one link."""
        primary_hubs = self._hopeful.select(
            "node", "weight", array_min("prefix.hub").alias("group")
        )
        initial_cells = linking.assign_initial_cells(
            primary_hubs, self._capacity
        ).withColumn("host", lit(False))
        labels = linking.star_connected_components(
            self._links(initial_cells, self._members)
        )

        unresolved = materialize(self._mixed_lists(labels), visits=count("*"))
        if not unresolved.seen["visits"]:
            return labels
        flagged = materialize(linking.flag_minority_components(unresolved.rows)).rows
        assignments = materialize(
            linking.assign_pairing_cells(flagged, self._capacity)
        ).rows
        matches = self._links(assignments, self._members.drop("text"))
        matched = materialize(
            matches.selectExpr("cell", "explode(array(src, dst)) AS known")
        ).rows
        to_verify = join_evenly(
            assignments, matched.distinct(), ["cell", "known"], "semi"
        )
        return linking.merge_components(labels, self._links(to_verify, self._members))

    def _mixed_lists(self, labels: DataFrame) -> DataFrame:
        """Assign nodes to the hubs of their prefix lists that span several ``known`` components."""
        postings = lookup(self._hopeful, labels, ["node"]).select(
            "node", "weight", linking.label().alias("known"), inline("prefix")
        )
        token_flags = postings.groupBy("token").agg(
            (F.min("known") != F.max("known")).alias("mixed")
        )
        mixed_postings = join_evenly(
            postings, token_flags.filter("mixed"), ["token"], "semi"
        )
        return mixed_postings.select(
            col("hub").alias("group"), "node", "known", "weight"
        ).distinct()

    def _links(self, assignments: DataFrame, members: DataFrame) -> DataFrame:
        """Return links between components per ``cell``, or unverified matches if there is no text."""
        match_params = self._test
        cells = join_evenly(assignments, members, ["node"]).groupBy("cell")
        return cells.applyInArrow(
            lambda cell: _link_cell(cell, *match_params),
            "cell long, src long, dst long",
        )


def _link_cell(cell: pa.Table, threshold: int, width: int, percent: int) -> pa.Table:
    cell = cell.sort_by([("host", "descending"), ("node", "ascending")])
    tokens = cell["tokens"].combine_chunks()
    known_labels = cell["known"].to_numpy()
    shingle_to_bit = {}

    @cache
    def build_bitmap(member: int) -> tuple[int, int]:
        """Return a member's shingle count and a bitmap with one bit per distinct shingle."""
        shingles = shingle_set(cell["text"][member].as_buffer().to_pybytes(), width)
        bit_indices = [
            shingle_to_bit.setdefault(shingle, len(shingle_to_bit))
            for shingle in shingles
        ]
        mask = np.zeros(len(shingle_to_bit), bool)
        mask[bit_indices] = True
        return len(bit_indices), int.from_bytes(
            np.packbits(mask, bitorder="little"), "little"
        )

    def is_similar(*members: int) -> bool:
        (size, bitmap), (other_size, other_bitmap) = map(build_bitmap, members)
        overlap = (bitmap & other_bitmap).bit_count()
        return 100 * overlap >= percent * (size + other_size - overlap)

    inverted_index = InvertedLists(
        tokens.values.to_numpy(), tokens.offsets.to_numpy(), threshold
    )
    verify = is_similar if "text" in cell.column_names else lambda *_: True
    labels = connect_matches(
        inverted_index, known_labels, int(cell["host"].to_numpy().sum()), verify
    )
    src, first_indices = np.unique(known_labels, return_index=True)
    links = pa.table(
        {
            "cell": cell["cell"].take(first_indices),
            "src": src,
            "dst": labels[first_indices],
        }
    )
    return links.filter(src != labels[first_indices])

"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Signature trees find the links. The preceding steps only select which sets are compared in the same
tree, and never drop a link:

1. A count-min sketch identifies shingles that are unique to one document. Documents with too many
   of these cannot be linked. The remaining sets are deduplicated before the join.
2. Linked sets share one of their rarest shingles (prefix filtering). Sets connected through such
   shingles form a *neighbourhood* (the ``area`` column), and links never cross neighbourhoods.
3. A neighbourhood that fits in one task uses a single tree. In larger ones, sets with the same
   first or last shared shingle are compared first, which connects most near-duplicates. The rest
   are partitioned by content and pruned by signature; see ``content_tiles``.

Trees emit only links that merge components, so a large group is never expanded into all its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from rewardlens.llm import linking
from rewardlens.llm.arrays import (
    FINGERPRINT_DTYPE,
    binary,
    flatten_column,
    lists,
    factorize_fingerprints,
    lengths_to_offsets,
)
from rewardlens.llm.content_tiles import assign_candidate_cells
from rewardlens.llm.corpus import select_id_and_text, materialize, text_hash
from rewardlens.llm.shingles import Shingles
from rewardlens.llm.signature_tree import SignatureTree
from rewardlens.llm.sketch import (
    DocumentBlocks,
    FrequencyEstimates,
    apply_with_estimates,
)
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.stacking import union_by_name

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Approximate number of shingles per tile. Each set counts as at least a thousandth of this.
TILE_SHINGLES = 500_000

# The initial pass uses smaller tiles, since a few near-duplicates per tile are enough.
_INITIAL_PASS_DIVISOR = 4
_SET_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, tokens binary, "
    "prefix array<long>, anchors array<long>"
)


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``n_shingles`` and its duplicate group's ``component_id`` and ``group_size``.

    A document's shingles are its distinct ``width``-word n-grams with A-Z lowercased, compared by
    128-bit fingerprint; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent``. The component id is the smallest id in the connected
    component, and its row is flagged as ``kept``. ``count_links`` adds ``n_links``, the number of
    other rows directly linked to each row. This needs one comparison per link between distinct sets,
    so its cost is quadratic in the size of a near-duplicate group.

    Null and empty texts have no shingles and are never linked. Texts are never truncated. Rows that
    share an id are separate documents, distinguished by ``text_hash``; duplicate rows are linked and
    get the same result. Null ids sort last. The output has one row per input row, so empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = select_id_and_text(docs, id_col, text_col)
    shingle_sets = apply_with_estimates(
        DocumentBlocks(texts.withColumn("text_hash", text_hash("text"))),
        lambda block: Shingles(block["text"], width).hashes,
        lambda block, estimates: _build_shingle_sets(block, estimates, width, percent),
        _SET_SCHEMA,
    )
    rows = materialize(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    ).rows

    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    distinct_sets = materialize(
        by_digest.agg(F.min("node").alias("node"), count("*").alias("copies"))
    ).rows
    similarity_join = _SimilarityJoin(
        rows, distinct_sets.select("node"), percent, tile_shingles
    )
    groups = lookup(distinct_sets, similarity_join.components(), ["node"]).withColumn(
        "group", linking.label()
    )
    if count_links:
        groups = lookup(
            groups,
            similarity_join.partners(distinct_sets.select("node", "copies")),
            ["node"],
        )
        groups = groups.withColumn(
            "n_links", zeroifnull("partners") + col("copies") - 1
        )
    groups = groups.drop("node", "copies", "component", "partners")

    members = rows.select("doc_id", "text_hash", "size", "digest", "node")
    members = lookup(members, groups, ["digest"], spread_by=["node"])
    return linking.with_group_representative(members.drop("digest", "node")).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        "group_size",
        "kept",
        "text_hash",
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


class _SimilarityJoin:
    """Similarity self-join of the distinct candidate sets, each identified by its ``node``."""

    def __init__(
        self, rows: DataFrame, nodes: DataFrame, percent: int, tile_shingles: int
    ):
        self._percent = percent
        self._capacity = tile_shingles
        self._sets = rows.filter("tokens IS NOT NULL").select("node", "size", "tokens")
        weight = linking.set_weight("size", tile_shingles)
        prefixes = rows.filter("prefix IS NOT NULL").select(
            "node", weight, "anchors", "prefix"
        )
        self._prefixes = join_evenly(prefixes, nodes, ["node"], "semi")
        members = join_evenly(
            self._neighbourhoods(), self._prefixes.drop("prefix"), ["node"]
        )
        tiled = linking.assign_tiles(materialize(members).rows, ["area"], tile_shingles)
        members = materialize(
            tiled.withColumn("crowded", col("tiles") > 1), any=F.max("crowded")
        )
        self._members = members.rows.drop("tiles", "tile")
        self._is_crowded = members.seen["any"]

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` that has at least one link."""
        if not self._is_crowded:
            return materialize(self._links(self._whole_areas())).rows.toDF(
                "node", "component"
            )
        skewed_members = self._members.filter("crowded")
        anchor_groups = skewed_members.select(
            "node", "weight", explode("anchors").alias("group")
        )
        initial_cells = linking.assign_initial_cells(
            anchor_groups, max(self._capacity // _INITIAL_PASS_DIVISOR, 1)
        )
        labels = linking.star_connected_components(
            self._links(self._whole_areas().union(initial_cells))
        )
        labelled_members = lookup(skewed_members, labels, ["node"]).withColumn(
            "known", linking.label()
        )
        return linking.merge_components(
            labels, self._links(self._meetings(labelled_members))
        )

    def partners(self, copy_counts: DataFrame) -> DataFrame:
        """Return, for each linked ``node``, the total ``copies`` of its directly linked nodes."""
        percent = self._percent
        skewed_members = self._members.filter("crowded")
        skewed_cells = self._meetings(skewed_members.withColumn("known", col("node")))
        cells_by_node = (
            self._whole_areas()
            .union(skewed_cells)
            .groupBy("node")
            .agg(collect_set("cell").alias("cells"))
        )
        assignments = join_evenly(cells_by_node, copy_counts, ["node"]).withColumn(
            "cell", explode("cells")
        )
        link_counts = self._cells(assignments).applyInArrow(
            lambda cell: _count_links_in_cell(cell, percent), "node long, partners long"
        )
        return link_counts.groupBy("node").agg(F.sum("partners").alias("partners"))

    def _postings(self) -> DataFrame:
        return self._prefixes.select("node", explode("prefix").alias("token"))

    def _neighbourhoods(self) -> DataFrame:
        """Return the ``area`` of each ``node`` that shares a prefix token with another node."""
        postings = self._postings()
        hubs = postings.groupBy("token").agg(
            F.min("node").alias("dst"), count("*").alias("n")
        )
        shared_postings = join_evenly(postings, hubs.filter("n > 1"), ["token"])
        edges = shared_postings.select(col("node").alias("src"), "dst").filter(
            "src != dst"
        )
        return linking.star_connected_components(edges).toDF("node", "area")

    def _whole_areas(self) -> DataFrame:
        single_tile_members = self._members.filter("NOT crowded")
        return single_tile_members.selectExpr("area AS cell", "node", "node AS known")

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Assign cells to members that share a prefix token with another ``known`` component.

        If an area's minority components fit in one tile, they can be compared with the whole area
        while every other set is shuffled only once.
        """
        postings = join_evenly(
            self._postings(), members.select("node", "known"), ["node"]
        )
        token_flags = postings.groupBy("token").agg(
            (F.min("known") != F.max("known")).alias("mixed")
        )
        candidates = join_evenly(
            postings, token_flags.filter("mixed"), ["token"], "semi"
        ).select("node")
        members = join_evenly(members, candidates.distinct(), ["node"], "semi")
        exceeds_capacity = col("stray_weight") > self._capacity
        flagged = materialize(
            linking.flag_minority_components(
                materialize(members.withColumn("group", col("area"))).rows
            ),
            plain=count_if(~exceeds_capacity),
            varied=count_if(exceeds_capacity),
        )
        assignments = [self._whole_areas().limit(0)]
        if flagged.seen["plain"]:
            assignments.append(
                linking.assign_pairing_cells(
                    flagged.rows.filter(~exceeds_capacity), self._capacity
                )
            )
        if flagged.seen["varied"]:
            sets = join_evenly(
                flagged.rows.filter(exceeds_capacity), self._sets, ["node"]
            )
            assignments.append(
                assign_candidate_cells(sets, self._percent, self._capacity)
            )
        return union_by_name(assignments).drop("host")

    def _cells(self, assignments: DataFrame) -> GroupedData:
        return join_evenly(assignments, self._sets, ["node"]).groupBy("cell")

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Run a signature tree on each ``cell`` and return the links as ``src`` and ``dst``."""
        percent = self._percent
        return self._cells(assignments).applyInArrow(
            lambda cell: _link_cell(cell, percent), "src long, dst long"
        )


def _build_signature_tree(cell: pa.Table, percent: int) -> SignatureTree:
    fingerprints, offsets = flatten_column(cell["tokens"], FINGERPRINT_DTYPE)
    tokens = np.split(factorize_fingerprints(fingerprints), offsets[1:-1])
    return SignatureTree(cell["size"].to_pylist(), tokens, percent)


def _count_links_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Count links, skipping pairs that share a lower-numbered cell to avoid double counting."""
    cell_id = cell["cell"][0].as_py()
    copies = cell["copies"].to_pylist()
    earlier_cells = [
        {other_id for other_id in cell_ids if other_id < cell_id}
        for cell_ids in cell["cells"].to_pylist()
    ]
    link_counts = [0] * len(cell)
    for left, right in _build_signature_tree(cell, percent).links():
        if earlier_cells[left].isdisjoint(earlier_cells[right]):
            link_counts[left] += copies[right]
            link_counts[right] += copies[left]
    return pa.table({"node": cell["node"], "partners": link_counts})


def _link_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Link each known component to the first component it is connected to in the signature tree."""
    tree = _build_signature_tree(cell, percent)
    known_labels = cell["known"].to_pylist()
    first_seen = {}
    for member, component in enumerate(known_labels):
        tree.unite(member, first_seen.setdefault(component, member))
    links = {
        known_labels[member]: known_labels[root]
        for member, root in enumerate(tree.components())
    }
    src, dst = np.array(list(links.items())).T
    return pa.table({"src": src, "dst": dst}).filter(src != dst)


def _build_shingle_sets(
    block: pa.Table, estimates: FrequencyEstimates, width: int, percent: int
) -> pa.Table:
    """Return each row's size and, for candidates, its digest, shared tokens, prefix and anchors.

    A link requires an overlap of at least ``percent`` of a set's tokens. With tokens ordered by
    estimated frequency, two linked sets must therefore share one before either has fewer than that
    many left.
    """
    shingles = Shingles(block["text"], width)
    hashes = shingles.hashes.view(np.int64)
    offsets = shingles.offsets
    counts = estimates.of(shingles.hashes)
    sizes = np.diff(offsets)
    num_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
    slack = num_shared - (percent * sizes + 99) // 100
    is_candidate = (sizes > 0) & (slack >= 0)

    positions = np.flatnonzero((counts > 1) & np.repeat(is_candidate, sizes))
    tokens = shingles.fingerprints(positions)
    token_offsets = lengths_to_offsets(num_shared * is_candidate)
    digests = [None] * len(block)
    prefixes = [np.empty(0, np.int64)]
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(token_offsets[row], token_offsets[row + 1])
        # Shingles not in the tokens are unique to one document, so their hashes are sufficient.
        set_bytes = (
            hashes[offsets[row] : offsets[row + 1]].tobytes()
            + tokens[row_slice].tobytes()
        )
        digests[row] = xxh3_128_digest(set_bytes)
        rarest = np.argsort(counts[positions[row_slice]], kind="stable")[
            : slack[row] + 1
        ]
        prefixes.append(hashes[positions[row_slice][rarest]])
    anchor_indices = np.column_stack([token_offsets[:-1], token_offsets[1:] - 1])[
        is_candidate
    ].ravel()

    def mask_non_candidates(values: pa.Array) -> pa.Array:
        return values.take(pa.array(np.arange(len(block)), mask=~is_candidate))

    prefix = lists(
        np.concatenate(prefixes), lengths_to_offsets((slack + 1) * is_candidate)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": mask_non_candidates(binary(tokens, token_offsets)),
            "prefix": mask_non_candidates(prefix),
            "anchors": mask_non_candidates(
                lists(
                    hashes[positions[anchor_indices]],
                    lengths_to_offsets(2 * is_candidate),
                )
            ),
        }
    )

"""Find similar pairs of sets within a single task by dual traversal of a signature tree.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. For two
nodes, these bound the overlap, and hence the Jaccard similarity, of any pair of sets below them, so
node pairs that cannot reach the threshold are pruned. Every shared token has its own bit, which
makes the bound exact at the leaves. Nodes whose sets are already connected are also skipped, so a
large group of near-duplicates needs roughly one comparison per member.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Node:
    """A subtree with a representative set, ``member``. If ``united``, all its sets are connected."""

    bitmap: int
    smallest: int
    largest: int
    most_shared: int
    member: int
    united: bool = True
    children: tuple["Node", ...] = ()


class SignatureTree:
    """An index over sets of the given ``sizes``. ``tokens`` may omit tokens unique to one set."""

    def __init__(
        self, sizes: Sequence[int], tokens: Sequence[np.ndarray], percent: int
    ):
        self._percent = percent
        self._parents = list(range(len(sizes)))
        self.comparisons = 0

        _, codes, counts = np.unique(
            np.concatenate(tokens), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        code_to_bit = np.cumsum(is_shared) - 1
        leaves = []
        for member, member_codes in enumerate(
            np.split(codes, np.cumsum([len(t) for t in tokens])[:-1])
        ):
            bits = code_to_bit[member_codes[is_shared[member_codes]]]
            mask = np.zeros(bits.max(initial=0) + 1, bool)
            mask[bits] = True
            bitmap = int.from_bytes(np.packbits(mask, bitorder="little"), "little")
            leaves.append(Node(bitmap, sizes[member], sizes[member], len(bits), member))
        # Similar sets tend to share their highest bits, so sorting puts them in the same subtrees.
        self._root = _build_tree(sorted(leaves, key=lambda leaf: leaf.bitmap))

    def unite(self, member_a: int, member_b: int) -> None:
        """Merge the connected components of two sets."""
        min_root, max_root = sorted((self._find(member_a), self._find(member_b)))
        self._parents[max_root] = min_root

    def components(self) -> list[int]:
        """Return, for each set, the lowest set index in its connected component."""
        for member_a, member_b in self.links():
            self.unite(member_a, member_b)
        return [self._find(member) for member in range(len(self._parents))]

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield each similar pair once, skipping pairs that ``unite`` has connected so far."""
        return self._links_within(self._root)

    def _find(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def _links_within(self, node: Node) -> Iterator[tuple[int, int]]:
        if node.children:
            for child in node.children:
                yield from self._links_within(child)
            yield from self._links_across(*node.children)
            node.united = self._are_connected(*node.children)

    def _links_across(self, left: Node, right: Node) -> Iterator[tuple[int, int]]:
        stack = [(left, right)]
        while stack:
            node_a, node_b = stack.pop()
            if self._are_connected(node_a, node_b) or not self._may_link(
                node_a, node_b
            ):
                continue
            if not node_a.children and not node_b.children:
                yield node_a.member, node_b.member
                continue
            if not node_a.children or (
                node_b.children and node_b.bitmap > node_a.bitmap
            ):
                node_a, node_b = node_b, node_a
            stack += [(child, node_b) for child in node_a.children]

    def _are_connected(self, node_a: Node, node_b: Node) -> bool:
        return (
            node_a.united
            and node_b.united
            and self._find(node_a.member) == self._find(node_b.member)
        )

    def _may_link(self, node_a: Node, node_b: Node) -> bool:
        self.comparisons += 1
        max_overlap = min(
            (node_a.bitmap & node_b.bitmap).bit_count(),
            node_a.most_shared,
            node_b.most_shared,
        )
        max_overlap = min(max_overlap, node_a.largest, node_b.largest)
        min_union = (
            max(node_a.smallest, max_overlap)
            + max(node_b.smallest, max_overlap)
            - max_overlap
        )
        return max_overlap > 0 and 100 * max_overlap >= self._percent * min_union


def _build_tree(leaves: Sequence[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.most_shared, right.most_shared),
        left.member,
        united=False,
        children=(left, right),
    )

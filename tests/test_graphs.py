"""Compare graph operators with Python references on random graphs, long paths and cycles."""

import random
from collections import Counter, defaultdict

import pytest

from rewardlens.operators.components import (
    connected_components,
    strongly_connected_components,
)
from rewardlens.operators.forests import compute_subtree_stats, find_roots
from rewardlens.operators.pagerank import pagerank
from rewardlens.sources.scratch import ScratchTable
from tests.support.compare import assert_same_rows
from tests.support.session import create_df

EDGE_SCHEMA = "src int, dst int"


def path_edges(first: int, last: int) -> list[tuple[int, int]]:
    return [(node, node + 1) for node in range(first, last)]


def cycle_edges(first: int, last: int) -> list[tuple[int, int]]:
    return [*path_edges(first, last), (last, first)]


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)}
    )


def compute_reachability(edges) -> dict[int, set[int]]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier = {start}, {start}
        while (
            frontier := {dst for src in frontier for dst in successors[src]} - visited
        ):
            visited |= frontier
        reachable[start] = visited
    return reachable


def group_nodes_by_label(labels_df) -> set[frozenset]:
    groups = defaultdict(list)
    for node, component in labels_df.collect():
        groups[component].append(node)
    assert all(
        len(set(group)) == len(group) and label in group
        for label, group in groups.items()
    )
    return set(map(frozenset, groups.values()))


@pytest.fixture
def passes(monkeypatch) -> Counter:
    """Count iterations by tracking scratch table writes, one per iteration."""
    counter = Counter()
    original_init = ScratchTable.__init__

    def counting_init(self, *args, **kwargs):
        counter["passes"] += 1
        original_init(self, *args, **kwargs)

    monkeypatch.setattr(ScratchTable, "__init__", counting_init)
    return counter


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Parent map of a 700-edge path, a random tree, an isolated root and a cycle with a tail."""
    rng = random.Random(5)
    return {
        **{0: None, 1_000: None, 2_000: None},
        **{dst: src for src, dst in path_edges(0, 700)},
        **{node: rng.randrange(1_000, node) for node in range(1_001, 1_200)},
        **{
            dst: src
            for src, dst in cycle_edges(3_000, 3_006) + path_edges(3_006, 3_040)
        },
    }


def path_to_root(parents, node) -> list[int] | None:
    path = [node]
    while parents[path[-1]] is not None:
        path.append(parents[path[-1]])
        if len(path) > len(parents):
            return None
    return path


def test_find_roots(spark, parents, passes):
    expected = []
    for node, parent in parents.items():
        path = path_to_root(parents, node)
        expected.append((node, parent, path and path[-1], path and len(path) - 1))
    assert_same_rows(
        find_roots(create_df(spark, list(parents.items()), "node int, parent int")),
        expected,
    )
    assert passes["passes"] <= 12


def test_compute_subtree_stats(spark, parents, passes):
    subtree_depths = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(path_to_root(parents, node) or []):
            subtree_depths[ancestor].append(depth)
    expected = [
        (node, depths.count(1), len(depths) - 1, max(depths))
        for node, depths in subtree_depths.items()
    ]
    assert_same_rows(
        compute_subtree_stats(
            create_df(spark, list(parents.items()), "node int, parent int")
        ),
        expected,
    )
    assert passes["passes"] <= 12


def test_connected_components(spark, passes):
    star_edges = [(5_000, leaf) for leaf in range(5_001, 5_200)]
    edges = (
        random_edges(1, 300, 170)
        + path_edges(1_000, 1_600)
        + star_edges
        + [(9_000, 9_000)]
    )
    expected = {
        frozenset(group)
        for group in compute_reachability(
            edges + [edge[::-1] for edge in edges]
        ).values()
    }
    actual = group_nodes_by_label(
        connected_components(create_df(spark, edges, EDGE_SCHEMA))
    )
    assert actual == {group for group in expected if len(group) > 1}
    assert passes["passes"] <= 16


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(2, 60, 85),
        cycle_edges(0, 400),
        cycle_edges(0, 2)
        + path_edges(2, 40)
        + cycle_edges(40, 41)
        + path_edges(41, 60)
        + [(70, 70)],
        path_edges(0, 300),
    ],
    ids=["random", "long circle", "circles joined by a chain", "long chain"],
)
def test_strongly_connected_components(spark, edges, passes):
    reachable = compute_reachability(edges)
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    actual = group_nodes_by_label(
        strongly_connected_components(create_df(spark, edges, EDGE_SCHEMA))
    )
    assert actual == {group for group in expected if len(group) > 1}
    assert passes["passes"] <= 60


@pytest.mark.parametrize(
    "links",
    [random_edges(3, 40, 55), [(1, 0), (2, 0), (3, 1), (3, 2)]],
    ids=["with circles", "shallow"],
)
def test_pagerank(spark, links):
    nodes = {node for edge in links for node in edge}
    out_degrees = Counter(src for src, _ in links)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degrees
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in links:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    in_degrees = Counter(dst for _, dst in links)
    expected = [(node, score, in_degrees[node]) for node, score in scores.items()]
    assert_same_rows(
        pagerank(create_df(spark, links, EDGE_SCHEMA), iterations=6), expected
    )

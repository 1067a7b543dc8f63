"""Count signature collisions by merging the posting lists of an inverted index within one task.

Each member appears in one posting list per (coordinate, value) pair of its signature. A member
with at least T collisions with a probe must still appear in the probe's lists after any T - 1 of
them are excluded, so only the shortest lists (the *prefix*) are merged. The longer lists are
checked by binary search, and only for candidates that can still reach T (Sarawagi and Kirpal,
2004; Li, Lu and Lu, 2008).
"""

from collections.abc import Callable

import numpy as np

from rewardlens.llm.arrays import lengths_to_offsets, concat_ranges


class InvertedLists:
    """An inverted index from token to members. Member ``m`` has ``tokens[offsets[m]:offsets[m + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, threshold: int):
        self._threshold = threshold
        self._offsets = offsets
        self._members = len(offsets) - 1
        _, list_ids, list_lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        member_ids = np.repeat(np.arange(self._members), np.diff(offsets))
        self._lists = list_ids[np.lexsort((list_lengths[list_ids], member_ids))]
        self._starts = lengths_to_offsets(list_lengths)
        # All posting lists concatenated, with each (list id, member id) entry packed into one integer.
        self._entries = np.sort(list_ids * self._members + member_ids)

    def merge_prefix(
        self, probe: int, upper_bound: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members below ``upper_bound`` in the probe's prefix lists, with prefix collision counts."""
        prefix_lists = self._own_lists(probe)[0]
        starts = self._starts[prefix_lists]
        stops = np.searchsorted(
            self._entries, prefix_lists * self._members + upper_bound
        )
        collisions = np.bincount(
            self._entries[concat_ranges(starts, stops - starts)] % self._members
        )
        candidates = np.flatnonzero(collisions)
        return candidates, collisions[candidates]

    def matching(
        self, probe: int, candidates: np.ndarray, collisions: np.ndarray
    ) -> np.ndarray:
        """Return the ``merge_prefix`` candidates that reach the threshold once suffix lists are counted."""
        remaining_lists = self._own_lists(probe)[1]
        batch_size = 4
        while len(remaining_lists) and (collisions < self._threshold).any():
            lookup_keys = (
                remaining_lists[:batch_size, None] * self._members + candidates
            )
            found = (
                self._entries[self._entries.searchsorted(lookup_keys)] == lookup_keys
            )
            collisions = collisions + found.sum(axis=0)
            remaining_lists = remaining_lists[batch_size:]
            batch_size = 4 * batch_size
            can_reach_threshold = collisions + len(remaining_lists) >= self._threshold
            candidates = candidates[can_reach_threshold]
            collisions = collisions[can_reach_threshold]
        return candidates

    def _own_lists(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        list_ids = self._lists[self._offsets[probe] : self._offsets[probe + 1]]
        prefix_length = max(len(list_ids) - self._threshold + 1, 0)
        return list_ids[:prefix_length], list_ids[prefix_length:]


def connect_matches(
    index: InvertedLists,
    initial_labels: np.ndarray,
    build_size: int,
    verify_pair: Callable[[int, int], bool],
) -> np.ndarray:
    """Merge components along verified matches, and return the minimum label of each member's component.

    The first ``build_size`` members form the build side, and the others are compared only against
    it; if ``build_size`` is 0, all pairs are considered. The candidate with the most prefix
    collisions is tried first, and members already in the probe's component are skipped, so a
    cluster of near-duplicates needs about one verification per member.
    """
    labels = initial_labels.copy()
    for probe in range(build_size, len(labels)):
        candidates, collisions = index.merge_prefix(probe, build_size or probe)
        for batch in np.split(np.argsort(-collisions, kind="stable"), [1]):
            unconnected = batch[labels[candidates[batch]] != labels[probe]]
            matches = index.matching(
                probe, candidates[unconnected], collisions[unconnected]
            )
            while len(matches):
                candidate, matches = matches[0], matches[1:]
                if verify_pair(probe, candidate):
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
                    matches = matches[labels[matches] != min_label]
    return labels

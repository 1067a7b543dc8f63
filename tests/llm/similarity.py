"""Synthetic near-duplicate corpora and a brute-force pairwise reference for grouping them."""

import random
from itertools import combinations

from tests.llm.support import generate_text, split_words

# Two words crafted to collide under the fast hash, used both separately and within one text.
_COLLIDING_WORDS = "referralrewarded", "gyhpcnaazi}7?ut&"
HASH_COLLISION_ROWS = [
    *enumerate(_COLLIDING_WORDS, 800),
    (802, " ".join(f"a b c d {word}" for word in _COLLIDING_WORDS)),
]


def reference_components(sets: list[set], percent: int = 80) -> list[set[int]]:
    components = [{member} for member in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            components[i] |= components[j]
            for member in components[i]:
                components[member] = components[i]
    return components


def build_shingle_sets(rows: list[tuple], width: int = 5) -> list[set]:
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + width])) for start in starts}
        )
    return shingle_sets


def expected_near_duplicate_groups(rows: list[tuple], width: int = 5) -> list[tuple]:
    shingle_sets = build_shingle_sets(rows, width)
    return [
        (
            doc_id,
            len(shingles),
            min({rows[i][0] for i in group} - {None}, default=None),
            len(group),
        )
        for (doc_id, _), shingles, group in zip(
            rows, shingle_sets, reference_components(shingle_sets)
        )
    ]


def make_edited_copies() -> list[tuple]:
    """Generate chains of edited copies, a cluster sharing one passage, and threshold pairs."""
    rng, texts = random.Random(2), []
    for seed in range(6):
        words = generate_text(seed, 90).split()
        for _ in range(15):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(90)] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    texts += [
        f"{generate_text(70, 60)} {generate_text(71 + k, k % 14)}" for k in range(60)
    ]
    texts += [
        generate_text(200, 12),
        generate_text(200, 14),
        generate_text(201, 11),
        generate_text(201, 13),
        generate_text(0, 90).upper(),
    ]
    texts += ["Two words", "two\nWORDS", "two words more", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_templated_pages(count: int, pool: int, words: int) -> list[tuple]:
    """Generate pages of six paragraphs, sampled from ``pool`` paragraphs of ``words`` words."""
    rng = random.Random(3)
    paragraphs = [generate_text(seed, words) for seed in range(pool)]
    return [(doc_id, "\n".join(rng.sample(paragraphs, 6))) for doc_id in range(count)]

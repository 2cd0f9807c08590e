"""The n-gram join against brute force over all pairs."""

import random

import numpy as np

from tickercast.llm import jaccard_join as J
from tickercast.llm import pages


def _sets(texts):
    out = {}
    for doc_id, text in texts:
        w = (text or "").lower().split()
        out[doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    return out


def _components(sets):
    group = {doc: doc for doc in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = []
    for size in (3, 4, 7, 9, 10, 12, 20, 36, 38, 67, 130, 300):
        for _ in range(2):
            base = rng.choices(vocabulary, k=size)
            for edits in (0, 0, 1, 1, 1, 2, 3):
                copy = list(base)
                for _ in range(edits):
                    place = rng.randrange(len(copy))
                    copy[place:place + 1] = rng.choice([[], ["new"], ["NEW", "er"]])
                texts.append((len(texts) * 2 + 10, " ".join(copy)))
            texts.append((len(texts) * 2 + 10, " ".join(base[:max(1, int(size * 0.87))])))
    rng.shuffle(texts)
    return texts + [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, "Word"), (6, "same " * 50), (7, "same " * 20_000)]


def test_components_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(*row, 1, 2) for row in texts + texts[:3]], "doc_id long, text string, node int, component long")
    rows = J.jaccard_groups(docs).collect()
    sets = _sets(texts)
    expected = _components(sets)
    assert len(rows) == len(texts) + 3
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {d: (len(s), expected[d]) for d, s in sets.items()}


def test_large_groups_are_compared_across_pages(spark, monkeypatch):
    monkeypatch.setattr(pages, "PAGE_POINTS", 3)
    rng = random.Random(5)
    base = rng.choices([f"w{i}" for i in range(500)], k=120)
    texts = []
    for i in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(120)] = f"x{rng.randrange(9)}"
        texts.append((i, " ".join(copy)))
    found = {r["doc_id"]: r["component_id"] for r in J.jaccard_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == _components(_sets(texts))


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(6)
    for size in [*range(1, 80), 200, 1000]:
        for _ in range(20):
            shared = rng.integers(1, 1 << 62, size, dtype=np.uint64)
            only = rng.integers(1, 1 << 62, int(J.most_different(np.array([size]))[0]) + 1, dtype=np.uint64)
            a, b = np.sort(shared), np.sort(np.concatenate([shared[len(only) // 2:], only[:len(only) // 2]]))
            overlap = len(np.intersect1d(a, b))
            if 100 * overlap < 85 * (len(a) + len(b) - overlap):
                continue
            keys = []
            for shingles in (a, b):
                sizes = np.array([len(shingles)])
                keys.append(set())
                for groups in {int(J.n_groups(sizes)[0]), int(J.n_groups(100 * sizes // 85)[0])}:
                    keys[-1] |= set(J._keys(shingles, sizes, np.array([groups]))[1].tolist())
            assert keys[0] & keys[1]


def test_empty_table(spark):
    assert J.jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

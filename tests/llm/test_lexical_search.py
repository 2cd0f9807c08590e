"""Ranked search against a plain-Python statement of the score."""

import math
import random
import re
from collections import Counter

from tickercast.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def _ranked(docs, items):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + (75 * sum(c.values()) * n_docs // n_terms if n_terms else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return sorted(rows)


def test_ranking_equals_brute_force(spark, monkeypatch):
    # Small blocks, so that the score to beat rises while a partition is searched.
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 4000)
    rng = random.Random(2)
    vocabulary = ["the", "and", "Äpfel", "naïve", "x1", "İstanbul", "日本"] + [f"word{i}" for i in range(300)]
    weights = [400, 300, 30, 20, 10, 5, 5] + [300 / (i + 1) for i in range(300)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "_", "\x7f", "\n"]) for w in rng.choices(vocabulary, weights, k=n))
    docs = [(i * 3, text(rng.choice([1, 5, 40, 200]))) for i in range(700)]
    docs += [(5000 + i, docs[i][1].upper() if i % 2 else docs[i][1]) for i in range(60)]
    docs += [(7000, None), (7001, ""), (7002, "--- !"), (7003, text(30_000)), (None, docs[5][1])]
    items = [(i, text(rng.choice([3, 40]))) for i in range(40)] + [(50, None), (51, ""), (52, "nowhere"), (53, "the the THE word1")]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, score int, rank int").repartition(3)
    found = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items)


def test_several_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue whale"), (3, "red whale")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "red"), (1, "fox"), (2, "whale"), (3, "red"), (4, "blue")], "item_id long, text string")
    once = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    assert [(item, rank, doc) for item, rank, doc, _ in once][:2] == [(1, 1, 1), (1, 2, 3)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 5)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == once
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0

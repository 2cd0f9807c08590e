"""The filter audit against a plain replay of all orders, document by document."""

import random
import re
from itertools import permutations

from tickercast.llm.filter_audit import audit_filters

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _replay(docs, labels):
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, is_toxic in labels if is_toxic == 1}
    fails = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copied = any((other or "") == text and other_id < doc_id for other_id, other, _ in docs)
        failed = {name for name, failing in [
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", copied)] if failing}
        fails.append((source or "", doc_id, failed))
    rows, shapley = {}, {}
    for part in {source for source, _, _ in fails}:
        inside = [(doc_id, failed) for source, doc_id, failed in fails if source == part]
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                removed = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in inside) - len(removed), sum(f == {name} for _, f in inside),
                    sum(d in good for d, _ in removed), sum(d in toxic for d, _ in removed)]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in rows.items()}


def test_every_step_of_every_order(spark):
    rng = random.Random(1)
    docs = []
    for i in range(120):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.choice([10, 60]))]
        if rng.random() < 0.5:
            words = [f"{w}{j}" for j, w in enumerate(words)]
        text = " ".join(words) + rng.choice(["", "", " $5", " ÄÖ x"])
        docs.append((i, text.upper() if rng.random() < 0.3 else text, rng.choice(["a", "a", "b", None, ""])))
    docs += [(200 + i, docs[i % 7][1], rng.choice("ab")) for i in range(40)]
    docs += [(300, None, "a"), (301, "", "b"), (302, " \n", None), (303, "word " * 30_000, "c"), docs[3], docs[3]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 320, 2)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, source string, part string, n int")
    found = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = _replay(docs, labels)
    assert len(found) == len(expected)
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] + [r["shapley"]] for r in found} == expected


def test_without_documents_or_labels(spark):
    frame = spark.createDataFrame([(1, "one two", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(frame.where("false"), labels).count() == 0
    assert {r["good_lost"] for r in audit_filters(frame, labels).collect()} == {0}

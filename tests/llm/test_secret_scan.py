"""The secret report against a plain-Python statement of its strong spans. All credentials here are made up for the test."""

import hashlib
import random
import re

from tickercast.llm.secret_scan import secret_report_job

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def _spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_report_counts_and_digest(spark, scratch):
    rng = random.Random(3)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    pieces = ["plain words é 日本 😀 ", "\n", lambda: f"password = {hexes(rng.choice([5, 11, 12, 30]))} ", lambda: f'API_KEY: "{hexes(20)}Q" ',
              lambda: f"AKIA{'B7' * rng.choice([6, 7, 9])} ", lambda: hexes(rng.choice([15, 16, 40])) + " ", "token: short ", "user=somebody "]
    texts = [(i, "".join(p() if callable(p) else p for p in rng.choices(pieces, k=rng.randint(1, 25)))) for i in range(200)]
    texts += [(900, None), (901, ""), (902, "x" * 100_000 + " secret=abcdefghijkl"), texts[0]]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    names = ["assign", "access", "hex"]
    expected = []
    for doc_id, text in texts:
        spans = _spans(text or "")
        listed = ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)
        expected.append((doc_id, *[sum(s[1] == kind for s in spans) for kind in range(3)], hashlib.sha256(listed.encode()).hexdigest()))
    found = secret_report_job(spark, scratch).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(expected)

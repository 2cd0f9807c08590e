"""The whole corpus pipeline on a small invented corpus: each stage's decisions take effect."""

import random

import corpus_pipeline


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(400)]
    return " ".join(rng.choices(vocabulary, k=n))


def test_stages_take_effect(spark, scratch):
    item = _text(1000, 40)
    repeated = _text(1001, 60)
    docs = [(i, _text(i, 120)) for i in range(40)]
    docs += [(100, docs[3][1][:300] + docs[3][1][300:].replace(" ", "\n", 1)), (101, f"{_text(101, 60)} {item} {_text(102, 60)}"), (102, "too short"), (103, None),
             (104, f"{_text(104, 80)}\n{repeated}"), (105, f"{_text(105, 80)}\n{repeated}")]
    rows = [(doc_id, text, "xx", "s", len(text or "")) for doc_id, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept, texts = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {row["doc_id"] for row in docs.collect()}
        texts[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert not kept["quality rules"] & {102, 103} and len(kept["quality rules"]) >= 40
    assert kept["line deduplication"] == kept["quality rules"]
    assert sum(repeated in texts["line deduplication"][doc_id] for doc_id in (104, 105)) == 1
    assert len(kept["near-duplicates"] & {3, 100}) == 1
    assert kept["near-duplicates"] - kept["benchmark decontamination"] == {101}
    assert kept["source mixing"] <= kept["benchmark decontamination"]

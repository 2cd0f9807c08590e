"""Deduplication and decontamination on small invented texts, against plain-Python statements of the same rules."""

import random

from pyspark.sql import functions as F

from tickercast.llm import components, decontamination, near_duplicates, passages

SCHEMA = "doc_id long, text string, source string, component long, bucket string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 7, "b") for i, t in texts], SCHEMA)


def test_passages_of_fifty_words_stay_in_the_first_document_only(spark):
    shared, other = _words(1, 60), _words(2, 80)
    texts = {5: " ".join(other[:40] + shared + other[40:]), 2: " \n".join(shared), 9: " ".join(shared[:49]), 3: "", 4: None}
    rows = {r["doc_id"]: r for r in passages.drop_repeated_passages(_docs(spark, texts.items())).collect()}
    assert (rows[5]["n_words"], rows[5]["n_removed"], rows[5]["text"]) == (140, 60, " ".join(other))
    assert rows[2]["n_removed"] == 0 and rows[2]["text"] == " ".join(shared)
    assert rows[9]["n_removed"] == 0
    assert rows[3]["text"] == rows[4]["text"] == "" and rows[4]["n_words"] == 0
    assert rows[5]["source"] == "s" and rows[5]["bucket"] == "b"


def test_passages_of_an_empty_table(spark):
    assert passages.drop_repeated_passages(_docs(spark, [(1, "a")]).where("false")).count() == 0


def test_passages_are_removed_with_one_shuffle_of_the_texts(spark):
    plan = passages.drop_repeated_passages(_docs(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_near_duplicates_match_brute_force(spark):
    base = _words(3, 200)
    texts = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(base[:190])), (4, " ".join(_words(4, 50))),
             (5, "one two"), (6, "One  two"), (7, ""), (8, None), (9, " ".join(base[:100])), (None, " ".join(base))]
    for i in range(40):
        changed = list(base)
        for place in random.Random(i).sample(range(200), i % 12):
            changed[place] = f"x{i}"
        texts.append((100 + i, " ".join(changed)))
    found = near_duplicates.near_duplicate_groups(_docs(spark, texts)).where("doc_id is not null").collect()
    sets = {}
    for doc, text in texts:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets if doc is not None}
    for _ in range(len(group)):
        for a in group:
            for b in group:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == {d: (group[d], len(sets[d])) for d in group}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_nodes_of_a_bucket_are_all_compared(spark, scratch):
    # Neither node of the only link is the first, the last or the one with the most company.
    nodes = spark.createDataFrame([(node, [1], node) for node in range(1, 10)], "node long, buckets array<long>, mark long")
    found = components.group_similar(nodes, lambda a, b: F.abs(a - b) <= 20, lambda pairs: pairs.where("a = 4 and b = 6"), scratch)
    assert {tuple(row) for row in found.collect()} == {(4, 4), (6, 4)}


def test_leaks_are_found_with_few_edits_and_in_other_case(spark):
    item, other = " ".join(_words(6, 40)), " ".join(_words(7, 40))
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    edited = item.replace("a", "A").replace(" ", "\n", 3)
    edited = edited[:50] + "#" + edited[51:]
    texts = [(1, f"before {item} after"), (2, " ".join(_words(8, 400))), (3, f"xx {edited}"), (4, None), (5, ""), (6, item[:60])]
    rows = {r["doc_id"]: [leak["item_id"] for leak in r["leaks"]]
            for r in decontamination.mark_leaks(_docs(spark, texts), benchmark).collect()}
    assert rows == {1: [1], 2: [], 3: [1], 4: [], 5: [], 6: []}


def test_quotes_from_the_middle_of_a_benchmark_text_are_found(spark):
    item = " ".join(_words(9, 60))[:233]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(start, f"before {item[start:start + 125]} after") for start in range(0, 109, 9)] + [(500, item[40:185])]
    rows = decontamination.mark_leaks(_docs(spark, texts), benchmark).collect()
    assert all([leak["item_id"] for leak in row["leaks"]] == [1] for row in rows)


def test_of_repeated_rows_one_stays(spark):
    texts = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "seven eight"), (3, None), (3, None), (None, "ten"), (None, "ten")]
    rows = near_duplicates.drop_near_duplicates(_docs(spark, texts)).collect()
    assert sorted(str(row["doc_id"]) for row in rows) == ["1", "2", "3", "None"]

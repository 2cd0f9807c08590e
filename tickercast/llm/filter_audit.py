"""Audit how quality filters interact: what each one removes in every order, and its fair share.

Five filters can be applied in 120 orders, but what is left after some of them depends only on which
ones they were, not on their order. So each document is reduced to the set of filters it fails, documents
are counted by that set, and everything else is arithmetic over the 32 coalitions of filters:

- The removal game gives each coalition the number of documents that it removes.
- A step of an order removes the difference between two coalitions.
- The Hart-Mas-Colell potential of a coalition is (its value + the potentials of the coalitions with one filter
  less) / its size. A filter's Shapley value is the potential of all filters minus that of all others.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial, lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickercast.llm.frames import documents
from tickercast.session import prepare

FILTERS = "ABCDE"
COALITIONS = range(1 << len(FILTERS))
WORD_SEPARATORS = r"[\x20\x09-\x0D]+"

# Potentials are fractions over the coalition sizes; in these units they are whole numbers.
UNIT = lcm(*range(1, len(FILTERS) + 1))

STEP = "filter_order:string,step:int,filter:int,alone:int,before:int,after:int"

# Each game counts the removed documents for which a condition holds.
GAMES = {"removed": "true", "good_lost": "good", "toxic_lost": "toxic"}


def failed_text_filters(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the characters are A to Z.
    D: holds one of #$%&*|.
    """
    words = F.array_remove(F.split(text, WORD_SEPARATORS), "")
    conditions = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((condition.cast("int") * (1 << i) for i, condition in enumerate(conditions)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by the filters they fail: (part, failed, good, toxic, n).

    `failed` has one bit per filter; the last one, E, is set if a document with a smaller doc_id has the same text.
    Copies fail the same text filters, so they are counted per text first, and only the rows of the smallest
    doc_id do not fail E. A text or a source that many documents share is thus added up before it is shuffled.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"), failed_text_filters(text).alias("failed"))
    labelled = judged.join(marks, judged["doc_id"] == marks["labelled"], "left").withColumns(
        {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
    kinds = ["digest", "part", "failed", "good", "toxic"]
    per_text = labelled.groupBy("doc_id", *kinds).agg(F.count("*").alias("rows")).groupBy(*kinds).agg(
        F.sum("rows").alias("n"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "rows")).alias("first"))
    original = F.min("first").over(Window.partitionBy("digest"))["doc_id"]
    fresh = F.when(F.col("first.doc_id").eqNullSafe(F.col("original")), F.col("first.rows")).otherwise(F.lit(0))
    copied = 1 << FILTERS.index("E")
    return (
        per_text.withColumn("original", original).select("part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("failed"), fresh.alias("n")),
            F.struct((F.col("failed") + copied).alias("failed"), (F.col("n") - fresh).alias("n")))).alias("count"))
        .where("count.n > 0").groupBy("part", "count.failed", "good", "toxic").agg(F.sum("count.n").alias("n"))
    )


def removal_games(counts: DataFrame) -> DataFrame:
    """One row per part: its number of documents, and what each of the 32 coalitions removes, by game.

    Also `unique_fails`, the documents that fail one filter and no other.
    """
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    hit = lambda coalition: F.col("failed").bitwiseAND(coalition) != 0
    only = [F.col("failed") == 1 << i for i in range(len(FILTERS))]
    return counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        *[F.array(*[total(hit(c) & F.expr(counted)) for c in COALITIONS]).alias(game) for game, counted in GAMES.items()],
        F.array(*[total(condition) for condition in only]).alias("unique_fails"))


def shapley_values(games: DataFrame) -> DataFrame:
    """The games with `shapley`: per filter, what it removes summed over all orders."""
    without = lambda c: [c - (1 << i) for i in range(len(FILTERS)) if c >> i & 1]
    games = games.withColumn("potential_0", F.lit(0).cast("long"))
    for size in range(1, len(FILTERS) + 1):
        games = games.withColumns({
            f"potential_{c}": F.call_function(
                "div", F.col("removed")[c] * UNIT + sum((F.col(f"potential_{smaller}") for smaller in without(c)), F.lit(0)), F.lit(size))
            for c in COALITIONS if c.bit_count() == size})
    everyone = COALITIONS[-1]
    orders = factorial(len(FILTERS)) // UNIT
    values = [(F.col(f"potential_{everyone}") - F.col(f"potential_{everyone - (1 << i)}")) * orders for i in range(len(FILTERS))]
    return games.withColumn("shapley", F.array(*values)).drop(*[f"potential_{c}" for c in COALITIONS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per source.

    One row per part, filter_order and step, with the documents `kept` after the step, `removed` in it,
    `redundant` (failing the step's filter but removed before), `unique_fails` (failing no other filter), the labelled
    `good_lost` and `toxic_lost` in it, and `shapley` (removed by the filter, summed over all orders).

    A null text is an empty one; a null source is the part of the empty string. Rows that repeat a doc_id do not
    count as copies of each other. Documents without a doc_id come after all others. A document labelled several
    times is good or toxic if one label says so. An empty table gives no rows.
    """
    games = shapley_values(removal_games(count_failures(docs, labels)))
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "filter": i,
                          "alone": 1 << i, "before": before, "after": before + (1 << i)})
            before += 1 << i
    listed = F.from_json(F.lit(json.dumps(steps)), f"array<struct<{STEP}>>")
    gained = lambda game: F.col(game)[F.col("after")] - F.col(game)[F.col("before")]
    return games.select("*", F.inline(listed)).select(
        "part", "filter_order", "step",
        (F.col("total") - F.col("removed")[F.col("after")]).alias("kept"),
        gained("removed").alias("removed"), (F.col("removed")[F.col("alone")] - gained("removed")).alias("redundant"),
        F.col("unique_fails")[F.col("filter")].alias("unique_fails"),
        gained("good_lost").alias("good_lost"), gained("toxic_lost").alias("toxic_lost"),
        F.col("shapley")[F.col("filter")].alias("shapley"))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five quality filters over all documents, per source."""
    prepare(spark)
    return audit_filters(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))

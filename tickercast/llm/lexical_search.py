"""Rank all documents for each of a set of query texts by a BM25 score in whole numbers.

The corpus is read twice: to count how many documents hold each query term, then to score. Each task indexes a
block of documents at a time, keeping only the postings of query terms, and searches it for every query:

1. Term at a time: the short posting lists of a query are added up into one list of accumulated scores.
2. Document at a time: that list takes part in the search like any other list, with its highest score as its bound.
   Only documents of lists that can still lift one into the best so far are scored. The other lists are skipped to
   those documents, highest bound first, and documents that can no longer get there are given up on the way.

A task returns its best documents per query. What a query needs to beat rises from block to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.frames import documents
from tickercast.session import fresh_dir, prepare

BEST = 10
# A list is short if it holds at most this share of the documents of a block.
SHORT_SHARE = 1 / 16
SLICE_BYTES = 4 << 20
# Query texts searched together; more are searched in several passes, one after another.
QUERY_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)


def find_terms(texts: pa.Array) -> W.Words:
    """The terms of each text, with A to Z in lower case."""
    data = W.text_bytes(texts)
    return W.find_words(W.TextBytes(_TERM_BYTES[data.data], data.offsets), lower=True)


@dataclass
class Queries:
    """Query texts as lists of places in `terms`, the sorted hashes of all their terms."""

    ids: pa.Array
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    words = find_terms(texts)
    terms, place = np.unique(words.hashes, return_inverse=True)
    parts = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
    return Queries(ids, terms, [part[0] for part in parts], [part[1] for part in parts])


def _postings(words: W.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the term, text, occurrences) of the query terms in each text, by term, then text."""
    found = np.flatnonzero(W.is_in(words.hashes, terms))
    n_texts = len(words.first) - 1
    keys, occurrences = np.unique(np.searchsorted(terms, words.hashes[found]) * n_texts + words.text_of[found], return_counts=True)
    return keys // n_texts, keys % n_texts, occurrences


@dataclass
class Weights:
    """What the scores need to know of the corpus: documents and terms in all, and the weight of each query term."""

    n_docs: int
    n_terms: int
    of_term: np.ndarray


def weigh_terms(docs: DataFrame, queries) -> Weights:
    """Count the documents with a term, their terms, and the documents that hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = queries.value.terms
        holding, totals = np.zeros(len(terms), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for batch in batches:
            for start, stop in W.slices(batch["text"], SLICE_BYTES):
                words = find_terms(batch["text"][start:stop])
                holding += np.bincount(_postings(words, terms)[0], minlength=len(terms))
                totals += np.count_nonzero(np.diff(words.first)), len(words.hashes)
        places = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-2, -1], places])), pa.array(np.concatenate([totals, holding[places]]))], ["place", "n"])

    counts = {row["place"]: row["n"] for row in
              docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    n_docs = counts.get(-2, 0)
    weight = lambda holding: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    of_term = np.array([weight(counts.get(place, 0)) for place in range(len(queries.value.terms))], dtype=np.int64)
    return Weights(n_docs, counts.get(-1, 0), of_term)


@dataclass
class Block:
    """An index of some documents: the postings of term t are at first[t] to first[t + 1]."""

    first: np.ndarray
    text: np.ndarray
    score: np.ndarray
    highest: np.ndarray
    n_texts: int


def index_block(texts: pa.Array, terms: np.ndarray, weights: Weights) -> Block:
    words = find_terms(texts)
    term, text, occurrences = _postings(words, terms)
    length = 25 + 75 * np.diff(words.first) * weights.n_docs // max(weights.n_terms, 1)
    score = weights.of_term[term] * (1_000_000_000 * occurrences // (1000 * occurrences + 8 * length[text]))
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    highest = np.zeros(len(terms), dtype=np.int64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        highest[filled] = np.maximum.reduceat(score, first[filled])
    return Block(first, text, score, highest, len(texts))


def _look_up(texts: np.ndarray, scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The scores of the wanted texts in a list sorted by text; 0 for those that it lacks."""
    at = np.minimum(np.searchsorted(texts, wanted), len(texts) - 1)
    return np.where(texts[at] == wanted, scores[at], 0)


def search_block(block: Block, places: np.ndarray, repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a block that score at least `least` for a query, with their scores; others may be among them."""
    sizes = block.first[places + 1] - block.first[places]
    short = (sizes > 0) & (sizes <= max(1, block.n_texts * SHORT_SHARE))
    lists = []
    if short.any():
        n = sizes[short]
        at = np.arange(n.sum()) + np.repeat(block.first[places[short]] - np.cumsum(n) + n, n)
        # Doubles hold these sums exactly: they stay far below 2 ** 53.
        sums = np.bincount(block.text[at], block.score[at] * np.repeat(repeats[short], n)).astype(np.int64)
        held = np.flatnonzero(sums)
        if len(held):
            lists.append((int(sums[held].max()), held, sums[held]))
    for place, times in zip(places[(sizes > 0) & ~short], repeats[(sizes > 0) & ~short]):
        span = slice(block.first[place], block.first[place + 1])
        lists.append((int(block.highest[place] * times), block.text[span], block.score[span] * times))
    lists.sort(key=lambda entry: -entry[0])
    # within[i]: the most that the lists from i on can add to a document.
    within = np.cumsum([0] + [bound for bound, _, _ in reversed(lists)])[::-1]
    leading = int(np.count_nonzero(within[:-1] >= least))
    if not leading:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    sums = np.bincount(np.concatenate([texts for _, texts, _ in lists[:leading]]),
                       np.concatenate([scores for _, _, scores in lists[:leading]])).astype(np.int64)
    found = np.flatnonzero(sums)
    sums = sums[found]
    for i in range(leading, len(lists)):
        able = sums + within[i] >= least
        found, sums = found[able], sums[able]
        sums = sums + _look_up(lists[i][1], lists[i][2], found)
    return found, sums


def _best(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the BEST highest scores, equal ones by id."""
    if len(scores) > BEST:
        last = np.partition(scores, len(scores) - BEST)[len(scores) - BEST]
        rivals = np.flatnonzero(scores >= last)
    else:
        rivals = np.arange(len(scores))
    return rivals[np.lexsort((ids[rivals], -scores[rivals]))][:BEST]


def _search_queries(docs: DataFrame, ids: pa.Array, texts: pa.Array) -> DataFrame:
    """The best documents of each query in each partition: (query, doc_id, score)."""
    context = docs.sparkSession.sparkContext
    queries = context.broadcast(read_queries(ids, texts))
    weights = context.broadcast(weigh_terms(docs, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in asked.places]
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for start, stop in W.slices(batch["text"], SLICE_BYTES):
                block = index_block(batch["text"][start:stop], asked.terms, weights.value)
                for i, (scores, held) in enumerate(best):
                    least = max(1, int(scores[-1])) if len(scores) == BEST else 1
                    found, sums = search_block(block, asked.places[i], asked.repeats[i], least)
                    if len(found):
                        scores, held = np.concatenate([scores, sums]), np.concatenate([held, doc_ids[start:stop][found]])
                        chosen = _best(scores, held)
                        best[i] = scores[chosen], held[chosen]
        query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        if len(query):
            scores, held = (np.concatenate(part) for part in zip(*best))
            yield pa.RecordBatch.from_arrays(
                [asked.ids.take(pa.array(query)), pa.array(held, mask=held == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The BEST highest-scoring documents of each item: (item_id, rank, doc_id, score), ranks from 1.

    Documents with a score of 0 are left out, so an item may have fewer, or none if its text is null or empty.
    Equal scores are ranked by doc_id, documents without one last. Rows that repeat a doc_id are documents of their own.
    The distinct texts of rows of `items` that share an item_id, a whole number or null, make up one query.
    """
    spark = docs.sparkSession
    store = fresh_dir(spark, "lexical-search")
    asked = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")).checkpoint()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / QUERY_BYTES))
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        found = _search_queries(docs, part["item_id"].combine_chunks(), part["text"].combine_chunks())
        found.write.mode("append").parquet(store)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        spark.read.parquet(store).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST)
        .select(F.col("query").alias("item_id"), "rank", "doc_id", "score")
    )


def search_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    prepare(spark)
    return rank_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

"""Link documents whose sets of word n-grams overlap almost completely, without missing a link.

Documents are compared as sets of four-word shingles and linked if these share at least 85 % of their union. Hashing
shingles into groups turns a set into a point: its count in each group. Two sets cannot share more than the summed
minima of their counts, so points tell which pairs need no look at the texts. The points are indexed in two levels:

1. Pages. Points that share a centre are packed together, each point once. Each page has the corner of a box around
   its points; two pages whose corners allow too little overlap are not compared.
2. Points of two pages, compared all at once. Pairs that their counts allow are confirmed on the sets.

Which pages to compare follows from buckets. Sets that are linked differ in a limited number of shingles, and so in as
many groups at most. With more groups than that, some group holds the same shingles in both. The first groups of a
set, one more than may differ, are its bucket keys; linked sets always share one, so only pages that share a bucket matter.

Groups of copies would have as many pairs as the square of their size. So every set is first linked with one centre,
and pages are only made of sets whose buckets still hold several components, for pairs across them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.components import centre_pairs, connected_components, nearest_centres, shared_buckets
from tickercast.llm.frames import documents
from tickercast.llm.pages import confirm_pairs, links_across, sets_of_nodes
from tickercast.session import fresh_dir, prepare

SHINGLE = 4
MIN_PERCENT = 85

SLICE_BYTES = 2 << 20
# A set of up to 4 n shingles is keyed by n groups, so that few of them are empty.
LEAST_GROUPS, GROUP_SIZE = 8, 4


def shingle_sets(texts: W.TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the offset of each text's set.

    A text with fewer words than a shingle has its whole word sequence as its one shingle.
    """
    words = W.find_words(texts, lower=True)
    counts = np.diff(words.first)
    whole = W.whole_windows(words, SHINGLE)
    hashes, owner = [W.window_hashes(words.hashes, SHINGLE)[whole]], [words.text_of[:len(whole)][whole]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes.append(W.mix(W.window_hashes(words.hashes, length)[words.first[short]] + np.uint64(length)))
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def most_different(sizes: np.ndarray) -> np.ndarray:
    """How many shingles at most lie in only one of two linked sets, by the size of either."""
    return (100 - MIN_PERCENT) * (sizes + 100 * sizes // MIN_PERCENT) // (100 + MIN_PERCENT)


def n_groups(sizes: np.ndarray) -> np.ndarray:
    """The number of groups for sets of these sizes, a power of two; one group if linked sets must be equal."""
    needed = np.maximum(-(-sizes // GROUP_SIZE), LEAST_GROUPS)
    return np.where(most_different(sizes) == 0, 1, 1 << np.ceil(np.log2(needed)).astype(np.int64))


def _keys(shingles: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) of the fullest groups of each set, one more than may differ in linked sets.

    A group has the same place in this order in every set that holds the same shingles in it. So two linked sets share
    one of these groups. A set with too few groups that hold shingles is keyed by all its groups, also the empty ones;
    if two linked sets share only those, both are such sets.
    """
    mixed = W.mix(shingles + np.uint64(3))
    first = np.concatenate([[0], np.cumsum(groups)])
    owner = np.repeat(np.arange(len(sizes)), groups)
    of_shingle = np.repeat(np.arange(len(sizes)), sizes)
    place = first[of_shingle] + (mixed >> np.uint64(20)).astype(np.int64) % groups[of_shingle]
    order = np.argsort(place, kind="stable")
    held, starts, counts = np.unique(place[order], return_index=True, return_counts=True)
    content, fullness = np.zeros(first[-1], dtype=np.uint64), np.zeros(first[-1], dtype=np.int64)
    if len(held):
        content[held], fullness[held] = np.add.reduceat(mixed[order], starts), counts
    keys = W.mix(W.mix(content + groups[owner].astype(np.uint64)) + (np.arange(first[-1]) - first[owner]).astype(np.uint64))
    ranked = np.lexsort((keys, -fullness, owner))
    wanted = most_different(sizes) + 1
    few = np.add.reduceat(fullness > 0, first[:-1]) < wanted if len(sizes) else wanted
    rank = np.arange(first[-1]) - first[owner]
    chosen = ranked[(sizes[owner] > 0) & ((rank < wanted[owner]) | few[owner])]
    return owner[chosen], keys[chosen]


def _sketch(texts: W.TextBytes) -> pa.StructArray:
    """Node, set size and bucket keys of each text; a text without words has none."""
    shingles, offsets = shingle_sets(texts)
    sizes = np.diff(offsets)
    node = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        node[filled] = W.mix(np.add.reduceat(W.mix(shingles), offsets[filled]) + sizes[filled].astype(np.uint64))
    groups = n_groups(sizes)
    owner, keys = _keys(shingles, sizes, groups)
    # Linked sets of different size may have different numbers of groups; the smaller set is then keyed by both.
    larger = n_groups(100 * sizes // MIN_PERCENT)
    both = np.flatnonzero(larger > groups)
    if len(both):
        inside = np.repeat(larger > groups, sizes)
        other_owner, other_keys = _keys(shingles[inside], sizes[both], larger[both])
        owner, keys = np.concatenate([owner, both[other_owner]]), np.concatenate([keys, other_keys])
        order = np.argsort(owner, kind="stable")
        owner, keys = owner[order], keys[order]
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32), pa.array(keys.view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(node.view(np.int64)), pa.array(sizes.astype(np.int64)), lists],
                                      ["node", "n_shingles", "buckets"])


def _sketch_text(text: pa.Array) -> pa.Array:
    parts = [_sketch(W.text_bytes(text[start:stop])) for start, stop in W.slices(text, SLICE_BYTES)]
    return pa.concat_arrays(parts) if parts else _sketch(W.text_bytes(text))


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """For every document row: doc_id, n_shingles, n_copies and component_id, the smallest doc_id that links lead to.

    `n_copies` counts the rows with the same set of shingles, the row itself included. Documents without words, or
    without text, have no shingles and are linked with nothing: their n_copies is 1 and their component_id their doc_id.
    A document without a doc_id takes part in links; its component_id is null if no document of the component has one.
    """
    spark = docs.sparkSession
    store = fresh_dir(spark, "jaccard-join")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    (texts.select("doc_id", "text_key", F.arrow_udf(_sketch_text, "struct<node:long,n_shingles:long,buckets:array<long>>")("text").alias("sketch"))
     .select("doc_id", "text_key", "sketch.*").write.parquet(f"{store}/sketches"))
    sketches = spark.read.parquet(f"{store}/sketches").where("n_shingles > 0")
    (sketches.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("least"),
                                  F.min("buckets").alias("buckets"), F.count("*").alias("n_copies"))
     .write.parquet(f"{store}/nodes"))
    nodes = spark.read.parquet(f"{store}/nodes")

    shared_buckets(nodes).write.parquet(f"{store}/buckets")
    buckets = spark.read.parquet(f"{store}/buckets")
    sets_of_nodes(buckets, nodes, docs, shingle_sets).write.parquet(f"{store}/sets")
    sets = spark.read.parquet(f"{store}/sets")

    centres = nearest_centres(buckets).checkpoint()
    links = confirm_pairs(centre_pairs(centres), sets, MIN_PERCENT).checkpoint()
    found = connected_components(links)
    across = links_across(buckets, centres, found, sets, MIN_PERCENT, store).checkpoint()
    if not across.isEmpty():
        found = connected_components(links.unionByName(across))

    placed = nodes.join(found, "node", "left").select("node", "least", "n_copies", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = placed.join(smallest, "component").select("node", "n_copies", "component_id")
    everyone = spark.read.parquet(f"{store}/sketches").select("doc_id", "node", "n_shingles")
    linked = F.col("n_shingles") > 0
    return everyone.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("n_copies")).otherwise(F.lit(1)).alias("n_copies"))


def jaccard_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its set, the group that links lead to, and its number of copies."""
    return jaccard_groups(documents(prepare(spark), tables_dir))

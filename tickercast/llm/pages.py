"""Exact comparison of sets within buckets: points of shingle counts, packed into pages.

Hashing shingles into groups turns a set into a point: its count in each group. Two sets cannot share more than the
summed minima of their counts, so points tell which pairs need no look at the sets. Nodes that share a centre are
packed into one page, each once, and pages that share a bucket are compared, all points of one with all of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.frames import broadcast_if_small

SLICE_BYTES = 2 << 20
# Points have one count for each value of 16 hash bits; corners add them up to fewer.
CORNER = 256
PAGE_POINTS, PAGE_BYTES = 64, 1 << 19


def sets_of_nodes(wanted: DataFrame, nodes: DataFrame, docs: DataFrame,
                  shingle_sets: Callable[[W.TextBytes], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(node, shingles, point) of the wanted nodes: the sorted set, and the group of each shingle, as bytes.

    Sets are made anew from the text of the `sample` document of each node, as few nodes need them.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"], SLICE_BYTES):
                shingles, offsets = shingle_sets(W.text_bytes(batch["text"][start:stop]))
                groups = (W.mix(shingles + np.uint64(5)) >> np.uint64(48)).astype(np.uint16)
                parts = list(zip(offsets[:-1], offsets[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch["node"][start:stop], pa.array([shingles[a:b].tobytes() for a, b in parts], pa.binary()),
                     pa.array([np.sort(groups[a:b]).tobytes() for a, b in parts], pa.binary())], ["node", "shingles", "point"])

    samples = broadcast_if_small(wanted.select("node").distinct().join(nodes.select("node", "sample"), "node"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return (
        texts.join(samples, (texts["text_key"] == samples["sample.text_key"]) & texts["doc_id"].eqNullSafe(samples["sample.doc_id"]))
        .select("node", "text").dropDuplicates(["node"]).mapInArrow(sets, "node long, shingles binary, point binary")
    )


def confirm_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets share at least min_percent of their union."""
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = int(W.is_in(a, b).sum())
            out.append(100 * shared >= min_percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(F.arrow_udf(similar, "boolean")("left", "right")).select("a", "b")


def _enough(overlap: np.ndarray, sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether an overlap is enough for two sets with this many shingles in total."""
    return (100 + min_percent) * overlap >= min_percent * sizes


def _corner(groups: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The highest count of any point in each of CORNER groups."""
    return np.bincount(owner * CORNER + groups % CORNER, minlength=n * CORNER).reshape(n, CORNER).max(axis=0)


def _compare_pages(left: list[dict], right: list[dict], min_percent: int) -> list[dict]:
    """The pairs of points of two pages, in different components, whose counts allow enough overlap."""
    points = [[np.frombuffer(p["point"], np.uint16).astype(np.int64) for p in page] for page in (left, right)]
    sizes = [np.array([len(p) for p in page]) for page in points]
    flat = [np.concatenate(page) for page in points]
    owners = [np.repeat(np.arange(len(size)), size) for size in sizes]
    corners = [_corner(f, o, len(s)) for f, o, s in zip(flat, owners, sizes)]
    if not _enough(np.minimum(*corners).sum(), sizes[0].min() + sizes[1].min(), min_percent):
        return []
    # The k-th shingle of a group matches the k-th one of the other point, so shared entries add up to the minima.
    entries = []
    for groups, owner in zip(flat, owners):
        new = np.ones(len(groups), dtype=bool)
        new[1:] = (groups[1:] != groups[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new)
        entries.append(groups + ((np.arange(len(groups)) - starts[np.cumsum(new) - 1]) << 16))
    columns = np.unique(entries[0])
    tables = []
    for entry, owner, size in zip(entries, owners, sizes):
        known = W.is_in(entry, columns)
        table = np.zeros((len(size), len(columns)), dtype=np.float32)
        table[owner[known], np.searchsorted(columns, entry[known])] = 1
        tables.append(table)
    allowed = _enough(tables[0] @ tables[1].T, sizes[0][:, None] + sizes[1][None, :], min_percent)
    pairs = []
    for i, j in zip(*np.nonzero(allowed)):
        a, b = left[i], right[j]
        if a["component"] != b["component"]:
            pairs.append({"a": min(a["node"], b["node"]), "b": max(a["node"], b["node"])})
    return pairs


def _pack(nodes: DataFrame, centres: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes dealt into pages of limited size, together with others of their centre: (page, node, component)."""
    sized = nodes.join(centres, "node").join(sets.select("node", F.octet_length("shingles").alias("bytes")), "node")
    slots = sized.groupBy("centre").agg(F.greatest(
        F.ceil(F.count("node") / PAGE_POINTS), F.ceil(F.sum("bytes") / PAGE_BYTES)).alias("slots"))
    slot = F.pmod(F.xxhash64("node"), F.col("slots"))
    return sized.join(slots, "centre").select(F.xxhash64("centre", slot).alias("page"), "node", "component")


def links_across(buckets: DataFrame, centres: DataFrame, components: DataFrame, sets: DataFrame, min_percent: int,
                 store: str) -> DataFrame:
    """The links (a, b) between nodes that share a bucket but lie in different components so far."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([_compare_pages(a.as_py(), b.as_py(), min_percent) for a, b in zip(left, right)],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    spark = buckets.sparkSession
    placed = buckets.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    divided = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = placed.join(divided.select("bucket"), "bucket").checkpoint()
    packed = _pack(members.select("node", "component").distinct(), centres, sets).checkpoint()
    (packed.join(sets.select("node", "point"), "node").groupBy("page")
     .agg(F.collect_list(F.struct("node", "component", "point")).alias("points")).write.parquet(f"{store}/pages"))
    pages = spark.read.parquet(f"{store}/pages")

    # Buckets that lie on the same pages ask for the same comparisons.
    touched = members.join(packed.select("node", "page"), "node").groupBy("bucket").agg(
        F.sort_array(F.collect_set("page")).alias("pages")).select("pages").distinct()
    wanted = touched.select("pages", F.explode("pages").alias("page")).select("page", F.explode("pages").alias("other")).where("page <= other").distinct()
    others = pages.select(F.col("page").alias("other"), F.col("points").alias("others"))
    pairs = (
        wanted.join(pages, "page").join(others, "other")
        .select(F.inline(F.arrow_udf(compare, "array<struct<a:long,b:long>>")("points", "others"))).distinct().checkpoint()
    )
    return confirm_pairs(pairs, sets, min_percent)

"""Find near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

Documents are compared as sets of five-word shingles; two are linked if their sets share at
least 75 % of their union. The steps are:

1. Each text becomes MinHash samples, 30 band keys of four samples each, and an odd sketch:
   a bitmap in which every sample flips one bit. Texts with equal sets share one node.
2. Nodes that share a band key are candidates. Comparing all pairs of a bucket would grow with
   the square of a group of copies, so each node is first compared with one centre of its
   buckets. The bits in which two odd sketches differ tell dissimilar pairs apart; the others
   are confirmed on their full sets.
3. Nodes that share a bucket but lie in different components so far are compared in pages
   (`pages.py`), so no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.components import centre_pairs, connected_components, nearest_centres, shared_buckets
from tickercast.llm.frames import documents, fields_of, whole_row
from tickercast.llm.pages import confirm_pairs, links_across, sets_of_nodes
from tickercast.session import fresh_dir, prepare

SHINGLE = 5
MIN_PERCENT = 75

# A pair at 75 % misses all 30 bands of 4 samples with a probability of about 1 in 100,000.
BANDS, ROWS = 30, 4
# The odd sketch folds more samples than the bands use, as its precision grows with their number.
SAMPLES = 480

SKETCH_BITS = 2048
# Estimated similarity below which a pair is not compared: three standard deviations under 75 %.
LEAST_ESTIMATE = 0.68
MOST_DIFFERENT_BITS = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - LEAST_ESTIMATE) / SKETCH_BITS)))

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)


def shingle_sets(texts: W.TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the offset of each text's set.

    A text of one to four words has its whole word sequence as its one shingle.
    """
    words = W.find_words(texts, lower=True)
    shingles = W.window_hashes(words.hashes, SHINGLE)
    whole = W.whole_windows(words, SHINGLE)
    hashes, owner = [shingles[whole]], [words.text_of[:len(shingles)][whole]]
    counts = np.diff(words.first)
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes.append(W.mix(W.window_hashes(words.hashes, length)[words.first[short]] + np.uint64(length)))
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    owner = owner[order]
    order = order[np.argsort(owner.astype(np.uint16) if len(texts) < 1 << 16 else owner, kind="stable")]
    hashes, owner = hashes[order], np.sort(owner)
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _sketch(texts: W.TextBytes) -> dict[str, np.ndarray]:
    """Node, set size, band keys and odd sketch of each text; all zero for a text without words."""
    shingles, offsets = shingle_sets(texts)
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    starts = offsets[:-1][filled]
    rows = np.arange(len(filled))
    node = np.zeros(len(texts), dtype=np.uint64)
    bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
    odd = np.zeros((len(texts), SKETCH_BITS // 64), dtype=np.uint64)
    if len(filled):
        node[filled] = W.mix(np.add.reduceat(W.mix(shingles), starts) + sizes[filled].astype(np.uint64))
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        keys, bits = np.zeros((BANDS, len(filled)), dtype=np.uint64), np.zeros((len(filled), SKETCH_BITS // 64), dtype=np.uint64)
        for sample in range(SAMPLES):
            least = np.minimum.reduceat(short * _FACTORS[sample] + _SHIFTS[sample], starts)
            mixed = W.mix(least.astype(np.uint64) + (np.uint64(sample + 1) << np.uint64(32)))
            if sample < BANDS * ROWS:
                keys[sample // ROWS] = W.mix(keys[sample // ROWS] + mixed)
            place = mixed % np.uint64(SKETCH_BITS)
            bits[rows, (place >> np.uint64(6)).astype(int)] ^= np.uint64(1) << (place & np.uint64(63))
        bands[filled], odd[filled] = keys.T, bits
    return {"node": node, "n_shingles": sizes, "bands": bands, "odd": odd}


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1],
                                    pa.array(matrix.reshape(-1).view(np.int64)))


SKETCH = "struct<node:long,n_shingles:long,bands:array<long>,odd:array<long>>"


def _sketch_text(text: pa.Array) -> pa.Array:
    """The sketch of each text as one struct."""
    parts = [_sketch(W.text_bytes(text[start:stop])) for start, stop in W.slices(text, 2 << 20)] or [
        _sketch(W.text_bytes(text))]
    all_of = lambda name: np.concatenate([part[name] for part in parts])
    return pa.StructArray.from_arrays(
        [pa.array(all_of("node").view(np.int64)), pa.array(all_of("n_shingles").astype(np.int64)),
         _lists(all_of("bands")), _lists(all_of("odd"))], ["node", "n_shingles", "bands", "odd"])


def _alike(left: Column, right: Column) -> Column:
    """Whether two odd sketches differ in few enough bits."""
    different = [F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)]
    return sum(different, F.lit(0)) <= MOST_DIFFERENT_BITS


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document row: doc_id, text_key (hash of its text), n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to, the document's own included, and the
    document with that id is kept. Documents without words, or without text, have no shingles, are
    linked with nothing and kept. A document without a doc_id takes part in links; it is kept only if no
    document of its component has an id.
    """
    spark = docs.sparkSession
    store = fresh_dir(spark, "near-duplicates")
    (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.arrow_udf(_sketch_text, SKETCH)("text").alias("sketch"))
     .select("doc_id", "text_key", "sketch.*").write.parquet(f"{store}/sketches"))
    sketches = spark.read.parquet(f"{store}/sketches")

    (sketches.where("n_shingles > 0").groupBy("node")
     .agg(F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("bands").alias("bands"), F.min("odd").alias("odd"))
     .write.parquet(f"{store}/nodes"))
    nodes = spark.read.parquet(f"{store}/nodes")

    shared_buckets(nodes.select("node", F.col("bands").alias("buckets"))).write.parquet(f"{store}/buckets")
    buckets = spark.read.parquet(f"{store}/buckets")
    sets_of_nodes(buckets, nodes, docs, shingle_sets).write.parquet(f"{store}/sets")
    sets = spark.read.parquet(f"{store}/sets")
    centres = nearest_centres(buckets).checkpoint()
    left, right = (nodes.select(F.col("node").alias(name), F.col("odd").alias(f"odd_{name}")) for name in "ab")
    alike = centre_pairs(centres).join(left, "a").join(right, "b").where(_alike(F.col("odd_a"), F.col("odd_b"))).select("a", "b")
    links = confirm_pairs(alike, sets, MIN_PERCENT).checkpoint()
    components = connected_components(links)
    across = links_across(buckets, centres, components, sets, MIN_PERCENT, store).checkpoint()
    if not across.isEmpty():
        components = connected_components(links.unionByName(across))

    ids = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    placed = ids.join(components, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    found = placed.join(smallest, "component").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(found, "node", "left")
        .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that are kept, one of each group; all their columns stay as they are.

    Rows equal in doc_id and text are one document, of which one row stays.
    """
    kept = near_duplicate_groups(docs).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("copies")).checkpoint()
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))

    def among(wanted: DataFrame) -> DataFrame:
        return rows.join(wanted, F.col("id").eqNullSafe(wanted["doc_id"]) & (F.col("key") == wanted["text_key"]), "left_semi")

    found, repeated = among(kept.where("copies = 1")), kept.where("copies > 1")
    if not repeated.isEmpty():
        # Only texts of repeated rows are shuffled to drop the copies.
        found = found.unionByName(among(repeated).dropDuplicates(["id", "key"]))
    return found.select(*fields_of("row", docs.columns))


def near_duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count, its group and whether it is the one that stays."""
    return near_duplicate_groups(documents(prepare(spark), tables_dir)).drop("text_key")

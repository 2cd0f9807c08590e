"""Groups of similar items from shared buckets, and connected components, as DataFrame joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickercast.llm.frames import stored


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """For each node `u` the smallest of itself and its neighbours `v`."""
    return edges.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), the smallest node of its component.

    `links` has the long columns (a, b). Each turn points the larger neighbours of every node, then the
    smaller ones, at the smallest neighbour; paths shrink to stars within a number of turns that grows with
    the logarithm of their length. Each turn is checkpointed, which cuts the lineage and survives the loss
    of executors. Hot nodes are pre-aggregated, and their joins are split by adaptive execution.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest_neighbours(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("smallest").alias("v"))
        larger = larger.distinct()
        smaller = larger.join(_smallest_neighbours(larger), "u")
        edges = (
            smaller.where("v != smallest").select(F.col("v").alias("u"), F.col("smallest").alias("v"))
            .unionByName(smaller.select("u", F.col("smallest").alias("v"))).distinct().checkpoint()
        )
        before, state = state, edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                roots.withColumn("component", F.col("node")))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, company) of the buckets that several nodes share; `company` is their number. `nodes` has (node, buckets)."""
    # Both uses of the members read one shuffle.
    members = nodes.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "node").repartition("bucket")
    return members.join(members.groupBy("bucket").agg(F.count("node").alias("company")).where("company > 1"), "bucket")


def nearest_centres(buckets: DataFrame) -> DataFrame:
    """(node, centre): of the nodes that share a bucket with a node, itself included, the one with the most company.

    In a group of copies that is the text closest to what they have in common.
    """
    popular = buckets.groupBy("node").agg(F.struct((-F.sum("company")).alias("rank"), F.first("node").alias("centre")).alias("self"))
    first = buckets.join(popular, "node").groupBy("bucket").agg(F.min("self").alias("first"))
    return buckets.join(first, "bucket").groupBy("node").agg(F.min("first")["centre"].alias("centre"))


def centre_pairs(centres: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes with their centres; a node that is its own centre has none."""
    return centres.where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def star_pairs(buckets: DataFrame) -> DataFrame:
    """The pairs (a, b) of every node with the first and the last node of each of its buckets: all pairs of up to three nodes."""
    ends = buckets.groupBy("bucket").agg(F.array(F.min("node"), F.max("node")).alias("ends"))
    return buckets.join(ends, "bucket").select("node", F.explode("ends").alias("centre")).transform(centre_pairs)


def group_similar(nodes: DataFrame, near: Callable[[Column, Column], Column],
                  confirm: Callable[[DataFrame], DataFrame], store: str) -> DataFrame:
    """Components (node, component) of the nodes that share a bucket and are similar; others are left out.

    `nodes` has one row (node, buckets, mark) per node, with an array of bucket numbers. `near` says from two
    marks whether a pair is worth comparing, and `confirm` returns the pairs (a, b) that are truly linked.

    All pairs of a bucket would grow with the square of a group of copies. So near nodes are compared with a few centres only:
    the one with the most company, and two in each bucket. Then all near nodes that share a bucket but lie in different
    components so far are compared pair by pair, so no link between components is missed. `store` is an unused shared folder.
    """
    marks = nodes.select("node", "mark")
    buckets = stored(shared_buckets(nodes), f"{store}/buckets")

    left, right = (marks.select(F.col("node").alias(name), F.col("mark").alias(f"mark_{name}")) for name in "ab")
    compared = (
        centre_pairs(nearest_centres(buckets)).unionByName(star_pairs(buckets)).distinct()
        .join(left, "a").join(right, "b").where(near(F.col("mark_a"), F.col("mark_b"))).select("a", "b").checkpoint()
    )
    links = confirm(compared).checkpoint()
    components = connected_components(links).checkpoint()

    placed = buckets.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    divided = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    one = placed.join(divided.select("bucket"), "bucket").join(marks, "node").checkpoint()
    other = one.select([F.col(name).alias(f"other_{name}") for name in one.columns])
    pairs = (
        one.join(other, (F.col("bucket") == F.col("other_bucket")) & (F.col("node") < F.col("other_node"))
                 & (F.col("component") != F.col("other_component")) & near(F.col("mark"), F.col("other_mark")))
        .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
        .join(compared, ["a", "b"], "left_anti").checkpoint()
    )
    if pairs.isEmpty():
        return components
    return connected_components(links.unionByName(confirm(pairs)))

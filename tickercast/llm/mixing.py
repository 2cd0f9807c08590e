"""Mix document sources to target weights by Poisson replication.

A document of a source that should fill the share w of the mix, but makes up the
share p of the corpus, is repeated w / p times on average. The number of copies is
drawn from a Poisson distribution with that mean by inverting its cumulative
distribution at a uniform number hashed from the document, so a rerun and a
recomputed task draw the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm.frames import documents, fields_of, join_lookup, whole_row
from tickercast.session import prepare


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from the given columns."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def poisson_cdf(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to where the rest is below any double's precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["cdf"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5) -> DataFrame:
    """Mean copies per document of each source: (source, n_documents, rate).

    `weights` (source, weight) holds relative target shares of documents; a source it
    does not name gets none. Without it a source's share is proportional to its number
    of documents to the power `exponent`: 1 keeps the corpus as it is, 0 makes all
    sources equal. The mix has as many documents as the corpus, on average.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_documents"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n_documents", F.lit(exponent)))
    else:
        shares = weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        sizes = join_lookup(sizes, shares, "source").fillna(0.0, ["weight"])
    total = sizes.agg(F.sum("n_documents").alias("documents"), F.sum("weight").alias("weight")).first()
    scale = (total["documents"] or 0) / total["weight"] if total["weight"] else 0.0
    return sizes.select("source", "n_documents", (F.col("weight") * scale / F.col("n_documents")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, seed: int = 0) -> DataFrame:
    """The documents repeated to the target weights, in random order, with their copy number from 1.

    Documents without a source form a source of their own. Rows equal in doc_id and text
    draw the same number of copies. An input column named `copy` is replaced.
    """
    rates = repetition_rates(docs, weights, exponent).select("source", poisson_cdf(F.col("rate")).alias("cdf"))
    rows = docs.select(whole_row(docs).alias("row"), docs["source"].alias("source"),
                       F.xxhash64(docs["doc_id"], docs["text"]).alias("identity"))
    drawn = join_lookup(rows, rates, "source").withColumn("draw", _uniform(F.lit(seed), F.col("identity")))
    copies = F.size(F.filter("cdf", lambda p: p < F.col("draw")))
    return (
        drawn.withColumn("copies", copies).where("copies > 0")
        .select("row", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "identity", "copy"))
        .repartition("place").sortWithinPartitions("place")
        .select(*fields_of("row", docs.columns, without=("copy",)), "copy")
    )


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed so that a source's share grows with the square root of its size."""
    return mix_sources(documents(prepare(spark), tables_dir))

"""Documents dealt into chunks of bounded size, to look up corpus-wide facts per chunk.

Facts about words or passages of the whole corpus do not fit into one task. A chunk of
documents needs only those of its own words or passages: its distinct keys go out, are
joined with the rest of the corpus, and come back to the chunk. However frequent a key
is, it makes one row per chunk at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20


def with_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents as (chunk, n_chunks, doc_id, text, rest), not moved yet, and the number of chunks.

    `rest` packs the other columns. Documents are dealt by a hash of id and text, so a large source or a
    group of copies spreads over all chunks.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / CHUNK_BYTES))
    rest = [docs[f"`{name}`"].alias(name) for name in docs.columns if name not in ("doc_id", "text")]
    packed = F.struct(F.col("doc_id").alias("id"), *([F.struct(*rest).alias("columns")] if rest else []))
    return docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("chunk"), F.lit(n).alias("n_chunks"),
        F.col("doc_id").cast("long").alias("doc_id"), "text", packed.alias("rest"),
    ), n


def in_chunks(docs: DataFrame) -> DataFrame:
    """The documents from `with_chunks`, with each chunk in one partition."""
    chunked, n = with_chunks(docs)
    return chunked.repartition(n, "chunk")


def rest_of(docs: DataFrame, without: tuple[str, ...]) -> list:
    """The columns packed by `in_chunks`, except those that an operator replaces."""
    return [F.col(f"rest.columns.`{name}`").alias(name) for name in docs.columns if name not in ("doc_id", "text", *without)]

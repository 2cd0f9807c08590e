"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents(spark, tables_dir: str) -> DataFrame:
    """The table of documents in a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def whole_row(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{name}`"].alias(name) for name in df.columns])


def fields_of(struct: str, names: list[str], without: tuple[str, ...] = ()) -> list[Column]:
    """The columns packed by `whole_row`, except those that an operator replaces."""
    return [F.col(f"{struct}.`{name}`").alias(name) for name in names if name not in without]


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """The rows, computed once, and marked for broadcast if there are at most `max_rows` of them.

    A larger table is joined by shuffle, where adaptive execution splits the partitions of hot keys.
    """
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df


def stored(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """The rows, written to an unused path.

    Their shuffle files can be larger than the corpus, so they are released at once and not when Spark next collects garbage.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        rows.write.parquet(path, compression=compression)
    finally:
        conf.set(setting, before)
    return rows.sparkSession.read.parquet(path)


def join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left-join a lookup table with one row per key; null keys match each other."""
    lookup = broadcast_if_small(lookup.withColumnRenamed(on, "lookup_key"))
    return df.join(lookup, df[on].eqNullSafe(lookup["lookup_key"]), "left").drop("lookup_key")

"""The processing ledger of raw news payloads.

Each raw payload id is registered once as unprocessed, picked up while
pending, and marked processed after its articles are written. Parquet has no
UPDATE, so marking writes a new snapshot of the ledger next to the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unregistered_ids(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct non-null raw ids that no ledger row names, as ``(unique_id, false)``.

    Null ids are removed and ids are made distinct first: a ``NOT IN`` would
    drop a null id, which a plain anti join keeps.
    """
    ids = raw.select("unique_id").where(F.col("unique_id").isNotNull()).distinct()
    return ids.join(ledger.select("unique_id"), "unique_id", "left_anti").select(
        "unique_id", F.lit(False).alias("is_processed"))


def pending(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows with at least one unprocessed ledger row; a semi join never repeats a raw row.

    Payloads are large and open ids are usually the newest landings, so the
    earliest landing time among the open ids is found first from the narrow
    id and time columns. Filtering the payload scan on it is pushed into the
    Parquet reader, whose file and row-group statistics then skip the older
    landings of an append-only raw table. Without a ``fetch_date`` column, or
    when an open id has no landing time, the whole table is read.
    """
    open_ids = ledger.where(F.col("is_processed").eqNullSafe(False)).select("unique_id")
    if "fetch_date" in raw.columns:
        stamps = raw.select("unique_id", "fetch_date").join(open_ids, "unique_id", "left_semi")
        # The bound travels as epoch microseconds: a Python datetime would pass
        # through the driver's local time zone and can shift by an hour at DST.
        row = stamps.agg(F.min(F.unix_micros("fetch_date")).alias("lo"),
                         F.count_if(F.col("fetch_date").isNull()).alias("nulls")).first()
        if row["lo"] is not None and row["nulls"] == 0:
            raw = raw.where(F.col("fetch_date") >= F.timestamp_micros(F.lit(row["lo"])))
    return raw.join(open_ids, "unique_id", "left_semi")


def mark_processed(ledger: DataFrame, handled_ids: DataFrame) -> DataFrame:
    """Every ledger row, flagged processed when it already was or its id was handled."""
    handled = handled_ids.select("unique_id").distinct().withColumn("_handled", F.lit(True))
    joined = ledger.join(handled, "unique_id", "left")
    return joined.select("unique_id", (F.col("is_processed") | F.coalesce(F.col("_handled"), F.lit(False)))
                         .alias("is_processed"))


def register(spark: SparkSession, raw: DataFrame, ledger_path: str) -> int:
    """Append unregistered raw ids to the ledger at ``ledger_path``; returns how many."""
    ledger = spark.read.parquet(ledger_path)
    # Materialise the new rows before appending to the table they were computed from.
    staged = unregistered_ids(raw, ledger).checkpoint(eager=True)
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(ledger_path)
    return count


def flagged_pending(raw: DataFrame) -> DataFrame:
    """The payloads whose own ``is_processed`` flag is false, where the raw table itself keeps it; a null flag is not false."""
    return raw.where(~F.col("is_processed"))


def mark_flagged(raw: DataFrame, handled_ids: DataFrame, out_path: str) -> DataFrame:
    """Write the raw table with the flag of the handled rows set, as a new snapshot at the unused ``out_path``."""
    handled = handled_ids.select("unique_id", F.lit(True).alias("_handled")).distinct()
    marked = raw.join(handled, "unique_id", "left").withColumn("is_processed", F.coalesce("_handled", "is_processed"))
    marked.select(*raw.columns).write.parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)


LEDGER_REGISTER_SQL = """
SELECT DISTINCT unique_id, false AS is_processed FROM raw_news
WHERE unique_id IS NOT NULL AND unique_id NOT IN (SELECT unique_id FROM news_ledger WHERE unique_id IS NOT NULL)
"""

LEDGER_PENDING_SQL = """
SELECT * FROM raw_news r
WHERE EXISTS (SELECT 1 FROM news_ledger l WHERE l.unique_id = r.unique_id AND l.is_processed = false)
"""

LEDGER_MARK_PROCESSED_SQL = f"""
SELECT l.unique_id,
       l.is_processed OR coalesce(l.unique_id IN (SELECT unique_id FROM ({LEDGER_PENDING_SQL})), false) AS is_processed
FROM news_ledger l
"""

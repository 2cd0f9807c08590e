"""Incremental versions of the batch jobs, as Structured Streaming queries.

Every stream reads arriving files with a declared schema, keeps its progress
in a checkpoint, and writes through ``foreachBatch``. Spark may replay the
last micro-batch after a failure, so each batch write is idempotent: rows are
either keyed and anti-joined against what is already stored, or written to a
partition named by the batch id with dynamic overwrite. The default trigger
processes what has arrived and stops (``availableNow``); pass
``processing_time`` to run continuously.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickercast.functions.time import utc_date
from tickercast.operators import dedup, panel, prototype
from tickercast.plans import ingest_jobs, news_jobs
from tickercast.schemas import CLEAN_NEWS_SCHEMA, PRICE_BAR_SCHEMA, RAW_NEWS_SCHEMA, RAW_STOCKS_SCHEMA
from tickercast.session import prepare
from tickercast.sources import news_feed, price_feed, typed_tables

log = logging.getLogger(__name__)


def _start(stream: DataFrame, handler, checkpoint_path: str, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _source(spark: SparkSession, fmt: str, path: str, schema, max_files_per_trigger: int | None, **options):
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing a replayed batch's earlier write."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# --- landing --------------------------------------------------------------------------------------

def start_news_ingest_stream(spark: SparkSession, landing_path: str, raw_table_path: str, quarantine_path: str,
                             checkpoint_path: str, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land JSON-lines news responses as they arrive: validate, append accepted, quarantine the rest."""
    prepare(spark)
    from tickercast.schemas import LANDED_NEWS_SCHEMA

    stream = _source(spark, "json", landing_path, ingest_jobs.landed_schema(LANDED_NEWS_SCHEMA), max_files_per_trigger,
                     timestampFormat=ingest_jobs.LANDED_TIMESTAMP_FORMAT, columnNameOfCorruptRecord=ingest_jobs.BROKEN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = ingest_jobs.judge_landed_news(batch)
        _land_new_rows(judged.where("accepted").select(*RAW_NEWS_SCHEMA.fieldNames()), raw_table_path, batch_id)
        _land_new_rows(judged.where(~F.col("accepted")).select(*RAW_NEWS_SCHEMA.fieldNames(), "reason"), quarantine_path, batch_id)

    return _start(stream, handle, checkpoint_path, processing_time)


def _land_new_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the responses that no earlier batch has stored.

    A response's id covers its fetch time, so a repeated one was fetched within the times of this batch. Stored ids are
    looked up only there: batches hold narrow spans of time, and Parquet statistics skip the files of all others. A
    replayed batch replaces what it wrote before.
    """
    rows = rows.dropDuplicates(["unique_id"])
    stored = typed_tables.read_if_exists(rows.sparkSession, path)
    if stored is not None:
        # Times travel as microseconds: a Python datetime would pass through the local time zone.
        span = rows.agg(F.min(F.unix_micros("fetch_date")).alias("first"), F.max(F.unix_micros("fetch_date")).alias("last")).first()
        first, last = (F.timestamp_micros(F.lit(span[name]).cast("long")) for name in ("first", "last"))
        same_time = F.col("fetch_date").between(first, last) | F.col("fetch_date").isNull()
        known = stored.where(same_time & (F.col("batch_id") < batch_id)).select("unique_id")
        rows = rows.join(known, "unique_id", "left_anti").checkpoint()
    _write_batch_partition(rows, path, batch_id)


def read_raw_news(spark: SparkSession, raw_table_path: str) -> DataFrame:
    return spark.read.schema(RAW_NEWS_SCHEMA).parquet(raw_table_path).select(*RAW_NEWS_SCHEMA.fieldNames())


# --- clean news -----------------------------------------------------------------------------------

def start_clean_news_stream(spark: SparkSession, raw_source_path: str, lexicon: DataFrame, clean_path: str,
                            checkpoint_path: str, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean and score each raw payload once as raw news rows arrive."""
    prepare(spark)
    stream = _source(spark, "parquet", raw_source_path, RAW_NEWS_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = news_feed.parsed_payloads(batch).checkpoint(eager=True)
        rows = news_jobs.score_parsed(parsed, lexicon).select(*news_jobs.CLEAN_NEWS_COLUMNS)
        _write_batch_partition(rows, clean_path, batch_id)

    return _start(stream, handle, checkpoint_path, processing_time)


def read_clean_news(spark: SparkSession, clean_path: str) -> DataFrame:
    found = typed_tables.read_if_exists(spark, clean_path)
    if found is None:
        return spark.createDataFrame([], CLEAN_NEWS_SCHEMA)
    return found.select(*news_jobs.CLEAN_NEWS_COLUMNS)


# --- price bars -----------------------------------------------------------------------------------

def start_stock_bars_stream(spark: SparkSession, raw_source_path: str, existing_bars: DataFrame, added_path: str,
                            rejected_path: str, checkpoint_path: str, processing_time: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add every valid bar whose (symbol, date) the clean table lacks, as price payloads arrive.

    ``existing_bars`` is the clean table already present; added bars go to
    ``added_path``. Keys are checked against both, so a replayed batch or a
    key seen in an earlier batch adds nothing, and missed days are recovered.
    """
    prepare(spark)
    stream = _source(spark, "parquet", raw_source_path, RAW_STOCKS_SCHEMA, max_files_per_trigger)
    known = existing_bars.select("stock_symbol", "date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good, bad = price_feed.explode_history(batch)
        _write_batch_partition(bad, rejected_path, batch_id)
        fresh = dedup.dedup_stocks(good).join(known, ["stock_symbol", "date"], "left_anti")
        added = typed_tables.read_if_exists(session, added_path)
        if added is not None:
            fresh = fresh.join(added.select("stock_symbol", "date"), ["stock_symbol", "date"], "left_anti")
        staged = fresh.checkpoint(eager=True)
        if staged.count():
            staged.write.mode("append").parquet(added_path)

    return _start(stream, handle, checkpoint_path, processing_time)


def read_added_bars(spark: SparkSession, added_path: str) -> DataFrame:
    found = typed_tables.read_if_exists(spark, added_path, PRICE_BAR_SCHEMA)
    return found if found is not None else spark.createDataFrame([], PRICE_BAR_SCHEMA)


# --- daily sentiment ------------------------------------------------------------------------------

def start_daily_sentiment_stream(spark: SparkSession, news_source_path: str, store_path: str, result_path: str,
                                 checkpoint_path: str, processing_time: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep daily mean sentiment current as clean news arrives, however late.

    Deduplicated articles are kept in a store laid out by UTC day. A batch merges its articles with those stored for
    the days it touches, writes each of these days anew as one version, and replaces their means in the result. Only
    the newest version of a touched day is ever read, by its path; nothing lists the whole store. Versions are never
    changed, so a batch that is stopped half-way can be replayed. There is no watermark: a late article, however old,
    updates its day instead of being dropped. Older versions of a day may be deleted at any time.
    """
    prepare(spark)
    stream = _source(spark, "parquet", news_source_path, CLEAN_NEWS_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Days are bounded by the calendar, not by the news volume.
        days = [r["day"] for r in batch.select(utc_date(F.col("pub_date")).alias("day")).distinct().collect()]
        versions = _day_versions(session, store_path, batch_id - 1)
        stored = [_version_path(store_path, day, versions[day]) for day in days if day in versions]
        news = batch.select(*CLEAN_NEWS_SCHEMA.fieldNames())
        if stored:
            news = news.unionByName(session.read.schema(CLEAN_NEWS_SCHEMA).parquet(*stored))
        merged = dedup.dedup_news(news).withColumns({"day": utc_date(F.col("pub_date")), "batch_id": F.lit(batch_id)})
        (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(store_path))
        versions |= {day: batch_id for day in days}
        session.createDataFrame(list(versions.items()), VERSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{store_path}/_versions/{batch_id}")

        written = [_version_path(store_path, day, batch_id) for day in days]
        if written:
            means = panel.daily_sentiment(session.read.schema(CLEAN_NEWS_SCHEMA).parquet(*written)).withColumn("day", F.col("pub_date"))
            (means.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(result_path))

    return _start(stream, handle, checkpoint_path, processing_time)


VERSION_SCHEMA = "day date, batch_id int"


def _day_versions(spark: SparkSession, store_path: str, batch_id: int) -> dict:
    """The batch that last wrote each day of the store, as of the end of a batch."""
    found = typed_tables.read_if_exists(spark, f"{store_path}/_versions/{batch_id}")
    return {} if found is None else {row["day"]: row["batch_id"] for row in found.collect()}


def _version_path(store_path: str, day, batch_id: int) -> str:
    return f"{store_path}/day={day or '__HIVE_DEFAULT_PARTITION__'}/batch_id={batch_id}"


def read_daily_sentiment(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("company", "pub_date", "avg_score_description", "avg_score_title")


# --- actual closes for predictions ----------------------------------------------------------------

def start_fill_true_values_stream(spark: SparkSession, bars_source_path: str, forecasts: DataFrame,
                                  snapshots_path: str, checkpoint_path: str, processing_time: str | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fill predictions' actual closes as bars arrive, writing one predictions snapshot per batch.

    Snapshot ``batch_id = n`` is snapshot ``n - 1`` (or the initial
    predictions) with null actuals filled from batch ``n``'s bars; existing
    actuals never change, so replaying a batch rewrites the same snapshot.
    """
    prepare(spark)
    stream = _source(spark, "parquet", bars_source_path, PRICE_BAR_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = latest_snapshot(session, snapshots_path, before=batch_id)
        base = forecasts if previous is None else previous
        filled = _fill(base, batch).checkpoint(eager=True)
        _write_batch_partition(filled, snapshots_path, batch_id)

    return _start(stream, handle, checkpoint_path, processing_time)


def _fill(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    from tickercast.operators.evaluation import fill_true_values

    return fill_true_values(predictions, bars).drop("filled")


def latest_snapshot(spark: SparkSession, snapshots_path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot partition (below ``before`` when given), without its batch column."""
    stored = typed_tables.read_if_exists(spark, snapshots_path)
    if stored is None:
        return None
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    newest = stored.agg(F.max("batch_id").alias("b")).first()["b"]
    if newest is None:
        return None
    return stored.where(F.col("batch_id") == newest).drop("batch_id")


# --- prototype model ------------------------------------------------------------------------------

def start_incremental_fit_stream(spark: SparkSession, bars_source_path: str, models: DataFrame, state_path: str,
                                 checkpoint_path: str, eta: float = prototype.DEFAULT_ETA,
                                 processing_time: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One gradient step per company and arriving batch of bars.

    The model state is a snapshot per batch (``batch_id`` partitions): batch
    ``n`` starts from snapshot ``n - 1``, or from each company's newest stored
    prototype, and steps on the batch's bars dated after that model's date.
    """
    prepare(spark)
    stream = _source(spark, "parquet", bars_source_path, PRICE_BAR_SCHEMA, max_files_per_trigger)
    initial = prototype.latest_prototypes(models).select(
        "company", "date", "means", "scales", "coefficients", "intercept", F.lit(0).cast("bigint").alias("n_bars"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = latest_snapshot(session, state_path, before=batch_id)
        state = initial if previous is None else previous
        step = prototype.gradient_step(state, dedup.dedup_stocks(batch), eta)
        updated = state.select("company", "date", "means", "scales", "n_bars").join(
            step.withColumnRenamed("model_date", "date"), ["company", "date"])
        updated = updated.select("company", "date", "means", "scales", "coefficients", "intercept",
                                 (F.col("n_bars") + F.col("n_batch")).alias("n_bars"))
        _write_batch_partition(updated.checkpoint(eager=True), state_path, batch_id)

    return _start(stream, handle, checkpoint_path, processing_time)

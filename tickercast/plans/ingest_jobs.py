"""Jobs that land, validate and clean the raw news and price feeds.

Jobs that write take their output locations as arguments; when none is
given they take a fresh folder under the shared checkpoint root, so a rerun
never collides with an earlier one and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickercast.operators import dedup
from tickercast.schemas import FEATURES, LANDED_NEWS_SCHEMA, PRICE_BAR_SCHEMA, RAW_NEWS_SCHEMA, RAW_STOCKS_SCHEMA
from tickercast.session import fresh_dir, prepare
from tickercast.sources import ledger, news_feed, price_feed, typed_tables
from tickercast.sources.tables import (
    MODEL_STORE,
    NEWS_ARTICLES,
    NEWS_LEDGER,
    PRICE_BARS,
    RAW_NEWS,
    RAW_STOCKS,
    SEARCH_REQUESTS,
    read_table,
)

log = logging.getLogger(__name__)

# Landed response files carry fetch times with microseconds and an offset.
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


# --- news ---------------------------------------------------------------------------------------

def news_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_feed.validate_news(_read(spark, tables_dir, RAW_NEWS)).select("unique_id", "accepted", "reason")


def append_new_rows(spark: SparkSession, rows: DataFrame, table_path: str, key: str) -> int:
    """Append the rows whose ``key`` the table at ``table_path`` lacks; returns how many.

    The new rows are checkpointed before the append, so the write never reads
    the table it extends, and a rerun over the same input appends nothing.
    """
    existing = typed_tables.read_if_exists(spark, table_path)
    fresh = rows.dropDuplicates([key])
    if existing is not None:
        fresh = fresh.join(existing.select(key), key, "left_anti")
    staged = fresh.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(table_path)
    return n


def news_land_raw(landed: DataFrame) -> DataFrame:
    """Landed ``(company, fetch_date, data)`` responses with their deterministic ids; no validation."""
    return news_feed.with_news_id(landed)


def news_land_raw_job(spark: SparkSession, tables_dir: str, raw_table_path: str | None = None) -> DataFrame:
    """Give each landed response its id and append it to the raw news table."""
    landed = _read(spark, tables_dir, RAW_NEWS).select("company", "fetch_date", "data")
    path = raw_table_path or fresh_dir(spark, "raw-news")
    rows = news_land_raw(landed).checkpoint(eager=True)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(RAW_NEWS_SCHEMA).parquet(path)


BROKEN = "_broken_line"


def landed_schema(schema: T.StructType) -> T.StructType:
    """The schema of landed JSON lines, with a column for the text of broken ones."""
    return T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])


def _read_landed(spark: SparkSession, schema: T.StructType, landing_path: str) -> DataFrame:
    """Landed JSON lines; a line with a field that cannot be read keeps its text in ``_broken_line``."""
    return (spark.read.schema(landed_schema(schema)).option("timestampFormat", LANDED_TIMESTAMP_FORMAT)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN).json(landing_path))


def _judge_lines(landed: DataFrame, payload: str, validate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Validated responses. A broken line is rejected whatever its text says, and the text is kept as its payload."""
    if BROKEN not in landed.columns:
        return validate(landed)
    broken = F.col(BROKEN).isNotNull()
    judged = validate(landed.withColumn(payload, F.coalesce(F.col(BROKEN), F.col(payload))))
    return judged.withColumn("accepted", F.col("accepted") & ~broken).withColumn(
        "reason", F.when(broken, F.lit("malformed")).otherwise(F.col("reason"))).drop(BROKEN)


def read_landed_news(spark: SparkSession, landing_path: str) -> DataFrame:
    return _read_landed(spark, LANDED_NEWS_SCHEMA, landing_path)


def judge_landed_news(landed: DataFrame) -> DataFrame:
    """Landed responses with ids, ``accepted`` and ``reason``, computed once and stored."""
    # The id of a broken line covers its text, which is put in place of the payload first.
    judged = _judge_lines(landed, "data", news_feed.validate_news)
    return judged.withColumn("unique_id", news_feed.news_id(F.col("company"), F.col("fetch_date"), F.col("data"))).checkpoint(eager=True)


def ingest_news_batch(spark: SparkSession, landed: DataFrame, raw_table_path: str,
                      quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate landed responses, append accepted ones and quarantine the rest.

    Returns the accepted rows (with ids) and the per-company report. The
    validated batch is checkpointed once and reused by all three outputs.
    """
    validated = judge_landed_news(landed)
    accepted = validated.where("accepted").select("unique_id", "company", "fetch_date", "data")
    rejected = validated.where(~F.col("accepted")).select("unique_id", "company", "fetch_date", "data", "reason")
    appended = append_new_rows(spark, accepted, raw_table_path, "unique_id")
    quarantined = append_new_rows(spark, rejected, quarantine_path, "unique_id")
    log.info("news landing: %d appended, %d quarantined", appended, quarantined)
    report = validated.groupBy("company").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    return accepted, report


def ingest_news_files(spark: SparkSession, landing_path: str, raw_table_path: str,
                      quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The news landing job over JSON-lines response files at ``landing_path``."""
    prepare(spark)
    return ingest_news_batch(spark, read_landed_news(spark, landing_path), raw_table_path, quarantine_path)


def news_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_feed.explode_articles(_read(spark, tables_dir, RAW_NEWS))


def parse_published_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_feed.parse_publication_times(news_feed.explode_articles(_read(spark, tables_dir, RAW_NEWS)))


def news_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news_feed.flatten_articles(news_feed.explode_articles(_read(spark, tables_dir, RAW_NEWS)))


# --- ledger -------------------------------------------------------------------------------------

def ledger_register_job(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Register unknown raw ids in a copy of the ledger and return the registered rows."""
    raw = _read(spark, tables_dir, RAW_NEWS)
    current = _read(spark, tables_dir, NEWS_LEDGER)
    path = ledger_path or fresh_dir(spark, "ledger")
    new_rows = ledger.unregistered_ids(raw, current).checkpoint(eager=True)
    current.write.mode("append").parquet(path)
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(path)
    log.info("registered %d raw ids", n)
    return new_rows


def ledger_pending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.pending(_read(spark, tables_dir, RAW_NEWS), _read(spark, tables_dir, NEWS_LEDGER))


def write_marked_ledger(spark: SparkSession, current: DataFrame, handled_ids: DataFrame,
                        out_path: str) -> DataFrame:
    """Write the ledger with ``handled_ids`` processed as a new snapshot at ``out_path``."""
    ledger.mark_processed(current, handled_ids).write.parquet(out_path)
    return spark.read.parquet(out_path)


def ledger_mark_processed_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    raw = _read(spark, tables_dir, RAW_NEWS)
    current = _read(spark, tables_dir, NEWS_LEDGER)
    handled = ledger.pending(raw, current).select("unique_id")
    return write_marked_ledger(spark, current, handled, out_path or fresh_dir(spark, "ledger"))


# --- prices -------------------------------------------------------------------------------------

def stock_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_feed.validate_stocks(_read(spark, tables_dir, RAW_STOCKS)).select(
        "stock_symbol", "fetch_date", "accepted", "reason")


def stock_land_raw(responses: DataFrame) -> DataFrame:
    """The accepted price responses, stored as they came; no id is added."""
    return price_feed.validate_stocks(responses).where("accepted").select("stock_symbol", "raw_data", "fetch_date")


def stock_land_raw_job(spark: SparkSession, tables_dir: str, raw_table_path: str | None = None) -> DataFrame:
    path = raw_table_path or fresh_dir(spark, "raw-stocks")
    stock_land_raw(_read(spark, tables_dir, RAW_STOCKS)).write.mode("append").parquet(path)
    return spark.read.schema(RAW_STOCKS_SCHEMA).parquet(path)


def read_landed_stocks(spark: SparkSession, landing_path: str) -> DataFrame:
    schema = T.StructType().add("stock_symbol", "string").add("fetch_date", "timestamp").add("raw_data", "string")
    return _read_landed(spark, schema, landing_path)


def ingest_stock_batch(spark: SparkSession, landed: DataFrame, raw_table_path: str,
                       quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate landed price responses, append accepted ones and quarantine the rest.

    Price responses carry no id, so a record's identity for rerun safety is a
    hash of symbol, fetch time, text and its number among equal responses: repeats are all stored, and a
    rerun stores none again. One symbol's failures never stop the
    others: every record is judged on its own.
    """
    content = F.sha2(F.to_json(F.struct("stock_symbol", F.unix_micros("fetch_date").alias("t"), "raw_data")), 256)
    judged = _judge_lines(landed, "raw_data", price_feed.validate_stocks).withColumn("content", content)
    # Equal responses are counted, which adds up before the shuffle, and written out again with their numbers.
    columns = ["content", "stock_symbol", "raw_data", "fetch_date", "accepted", "reason"]
    numbered = judged.groupBy(*columns).agg(F.count("*").alias("copies")).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("repeat"))
    validated = numbered.withColumn("record_id", F.concat_ws("-", "content", "repeat")).drop("content", "repeat").checkpoint(eager=True)
    accepted = validated.where("accepted").select("record_id", "stock_symbol", "raw_data", "fetch_date")
    rejected = validated.where(~F.col("accepted")).select("record_id", "stock_symbol", "fetch_date",
                                                           "raw_data", "reason")
    appended = append_new_rows(spark, accepted, raw_table_path, "record_id")
    quarantined = append_new_rows(spark, rejected, quarantine_path, "record_id")
    log.info("price landing: %d appended, %d quarantined", appended, quarantined)
    report = validated.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    return accepted.drop("record_id"), report


def ingest_stock_files(spark: SparkSession, landing_path: str, raw_table_path: str,
                       quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return ingest_stock_batch(spark, read_landed_stocks(spark, landing_path), raw_table_path, quarantine_path)


def stock_explode_history_job(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    good, bad = price_feed.explode_history(_read(spark, tables_dir, RAW_STOCKS))
    bad.write.mode("append").parquet(rejected_path or fresh_dir(spark, "rejected-bars"))
    return good


def stock_latest_bar_job(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    good, bad = price_feed.latest_bars(_read(spark, tables_dir, RAW_STOCKS))
    bad.write.mode("append").parquet(rejected_path or fresh_dir(spark, "rejected-bars"))
    return good


def latest_date_per_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_feed.latest_date_per_symbol(_read(spark, tables_dir, RAW_STOCKS),
                                             _read(spark, tables_dir, PRICE_BARS))


def stock_incremental_load(spark: SparkSession, raw: DataFrame, clean_table_path: str,
                           rejected_path: str) -> DataFrame:
    """Append to the clean price table: all bars of a new symbol, else each payload's newest bar.

    Re-reads every payload of a symbol and appends the newest bar of each,
    whether loaded before or not, so repeats occur and a missed day stays
    missed; ``stream_stock_bars`` is the idempotent alternative.
    """
    clean = spark.read.parquet(clean_table_path)
    latest = price_feed.latest_date_per_symbol(raw, clean)
    good, bad = price_feed.split_bars(price_feed.incremental_entries(raw, latest))
    staged = good.checkpoint(eager=True)
    bad.write.mode("append").parquet(rejected_path)
    staged.write.mode("append").parquet(clean_table_path)
    return staged


def load_missing_bars(spark: SparkSession, payloads: DataFrame, clean_table_path: str,
                      rejected_path: str) -> DataFrame:
    """Append every valid bar of ``payloads`` whose (symbol, date) the clean table lacks.

    Meant for the payloads of one landing: the work grows with that landing,
    not with the history of raw responses. Running it again over the same
    payloads appends nothing, and a session an earlier run missed is
    recovered from any later payload that lists it. Rejected bars of the
    landing replace what an earlier run of it set aside at ``rejected_path``.
    """
    good, bad = price_feed.explode_history(payloads)
    fresh = dedup.dedup_stocks(good)
    existing = typed_tables.read_if_exists(spark, clean_table_path)
    if existing is not None:
        fresh = fresh.join(existing.select("stock_symbol", "date"), ["stock_symbol", "date"], "left_anti")
    staged = fresh.select(*[f.name for f in PRICE_BAR_SCHEMA.fields]).checkpoint(eager=True)
    bad.write.mode("overwrite").parquet(rejected_path)
    staged.write.mode("append").parquet(clean_table_path)
    return staged


def stock_incremental_load_job(spark: SparkSession, tables_dir: str, clean_table_path: str | None = None,
                               rejected_path: str | None = None) -> DataFrame:
    raw = _read(spark, tables_dir, RAW_STOCKS)
    if clean_table_path is None:
        clean_table_path = fresh_dir(spark, "clean-stocks")
        _read(spark, tables_dir, PRICE_BARS).write.parquet(clean_table_path)
    return stock_incremental_load(spark, raw, clean_table_path, rejected_path or fresh_dir(spark, "rejected-bars"))


# --- typed tables and models --------------------------------------------------------------------

def table_create_append_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Create a news table (type given as ``News``), append every clean article, read it back."""
    articles = _read(spark, tables_dir, NEWS_ARTICLES)
    location = location or fresh_dir(spark, "news-table")
    name = f"clean_news_{uuid.uuid4().hex[:12]}"
    typed_tables.create_table(spark, name, location, "News")
    typed_tables.create_table(spark, name, location, "News")
    n = typed_tables.append_rows(spark, name, articles, "News")
    log.info("appended %d rows to %s", n, name)
    return spark.table(name)


def model_store_write_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the stored models to a model table twice; the second write replaces, not repeats."""
    models = _read(spark, tables_dir, MODEL_STORE)
    path = table_path or fresh_dir(spark, "models")
    typed_tables.write_models(spark, models, path)
    return typed_tables.write_models(spark, models, path)


def model_store_lookup_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from tickercast.plans.run_dates import replay_as_of, to_date

    bars = _read(spark, tables_dir, PRICE_BARS)
    as_of = to_date(as_of) if as_of is not None else replay_as_of(bars)
    companies = bars.select(F.col("stock_symbol").alias("company")).distinct()
    return typed_tables.lookup_models(_read(spark, tables_dir, MODEL_STORE), companies, as_of, FEATURES)


def model_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the stored models: name, company, date, kind, feature count, rows trained on, newest or not."""
    from tickercast.schemas import PROTOTYPE_FEATURES

    return typed_tables.list_models(_read(spark, tables_dir, MODEL_STORE), FEATURES, PROTOTYPE_FEATURES)


def ingest_report(tickers: DataFrame, raw_news: DataFrame, raw_stocks: DataFrame) -> DataFrame:
    """One row per ticker and feed: responses, accepted, rejected, claimed and received counts."""
    from tickercast.functions import payloads as P

    news = news_feed.judge_payloads(raw_news)
    v = F.col(P.PARSED)
    news_stats = news.groupBy(F.col("company")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.sum(F.when(F.col("accepted"), F.coalesce(P.get(v, "$.totalResults", "bigint"), F.lit(0)))).alias("claimed"),
        F.sum(F.when(F.col("accepted"), F.size(P.get(v, "$.articles", "array<variant>")))).cast("bigint")
        .alias("received"),
    ).withColumn("feed", F.lit("news"))
    stocks = price_feed.judge_payloads(raw_stocks)
    entries = F.coalesce(F.size(price_feed.series(F.col(P.PARSED))), F.lit(0))
    entries = F.when(entries < 0, F.lit(0)).otherwise(entries)
    stock_stats = stocks.groupBy(F.col("stock_symbol").alias("company")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.lit(None).cast("bigint").alias("claimed"),
        F.sum(F.when(F.col("accepted"), entries)).cast("bigint").alias("received"),
    ).withColumn("feed", F.lit("prices"))
    stats = news_stats.unionByName(stock_stats)
    grid = tickers.select("company").distinct().withColumn("feed", F.explode(F.array(F.lit("news"), F.lit("prices"))))
    joined = grid.join(stats, ["company", "feed"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "company", "feed",
        F.coalesce("responses", zero).alias("responses"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.when(F.col("feed") == "news", F.coalesce("claimed", zero)).alias("claimed"),
        F.coalesce("received", zero).alias("received"),
    )


def news_search_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Answer every search request from the clean article table."""
    from tickercast.operators.search import news_search
    from tickercast.plans.run_dates import replay_as_of, to_date

    as_of = to_date(as_of) if as_of is not None else replay_as_of(_read(spark, tables_dir, PRICE_BARS))
    return news_search(_read(spark, tables_dir, SEARCH_REQUESTS), _read(spark, tables_dir, NEWS_ARTICLES), as_of)


def news_backfill(spark: SparkSession, requests: DataFrame, articles: DataFrame, raw_table_path: str,
                  quarantine_path: str) -> DataFrame:
    """Run dated searches, validate their responses as the landing job does, and land them."""
    from tickercast.operators.search import backfill_payloads

    summary, landed = backfill_payloads(requests, articles)
    ingest_news_batch(spark, landed, raw_table_path, quarantine_path)
    return summary


def news_backfill_job(spark: SparkSession, tables_dir: str, raw_table_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    return news_backfill(spark, _read(spark, tables_dir, SEARCH_REQUESTS), _read(spark, tables_dir, NEWS_ARTICLES),
                         raw_table_path or fresh_dir(spark, "raw-news"),
                         quarantine_path or fresh_dir(spark, "news-quarantine"))


def ingest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_report(_read(spark, tables_dir, SEARCH_REQUESTS), _read(spark, tables_dir, RAW_NEWS),
                         _read(spark, tables_dir, RAW_STOCKS))


# Reference SQL over views named after the tables.
STOCK_LAND_RAW_SQL = f"""
SELECT s.stock_symbol, s.raw_data, s.fetch_date
FROM ({price_feed.ACCEPTED_STOCKS_SQL}) s
"""

TABLE_CREATE_APPEND_SQL = """
SELECT author, description, pub_date, title, url, source_name, company, score_description, score_title
FROM news_articles
"""

MODEL_STORE_WRITE_SQL = """
SELECT company, date, company || '_model_' || strftime(date, '%Y-%m-%d') AS model_name,
       features, means, scales, coefficients, intercept, n_train
FROM (SELECT *, row_number() OVER (PARTITION BY company, date ORDER BY intercept, n_train) AS rn FROM model_store)
WHERE rn = 1
"""

MODEL_STORE_LOOKUP_SQL = """
WITH run AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM price_bars),
c AS (SELECT DISTINCT stock_symbol AS company FROM price_bars),
m AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY company ORDER BY date DESC, model_name) AS rn
        FROM model_store WHERE date <= (SELECT as_of FROM run))
      WHERE rn = 1)
SELECT c.company, m.model_name IS NOT NULL AS found, m.model_name, m.date,
  CASE WHEN m.model_name IS NULL THEN ['avg_score_description', 'avg_score_title', 'open', 'high', 'low',
                                       'close', 'volume', 'rolling_avg_close'] ELSE m.features END AS features,
  CASE WHEN m.model_name IS NULL THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[] ELSE m.coefficients END
    AS coefficients,
  CASE WHEN m.model_name IS NULL THEN 0.0 ELSE m.intercept END AS intercept,
  CASE WHEN m.model_name IS NULL THEN 0 ELSE m.n_train END AS n_train
FROM c LEFT JOIN m ON m.company = c.company
"""

MODEL_CATALOG_SQL = """
WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company, date ORDER BY intercept, n_train) AS rn
                 FROM model_store) WHERE rn = 1),
k AS (
  SELECT company || '_model_' || strftime(date, '%Y-%m-%d') AS model_name, company, date,
    CASE WHEN features = ['avg_score_description', 'avg_score_title', 'open', 'high', 'low', 'close', 'volume',
                          'rolling_avg_close'] THEN 'full'
         WHEN features = ['open', 'high', 'low', 'volume'] THEN 'prototype' ELSE 'other' END AS kind,
    len(features) AS n_features, n_train
  FROM m)
SELECT *, date = max(date) OVER (PARTITION BY company, kind) AS is_newest FROM k
"""

INGEST_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT company FROM search_requests),
nv AS (SELECT r.company, v.accepted, r.data FROM raw_news r JOIN ({news_feed.NEWS_VALIDATE_SQL}) v USING (unique_id)),
n AS (SELECT company, count(*) AS responses, count(*) FILTER (WHERE accepted) AS accepted,
             count(*) FILTER (WHERE NOT accepted) AS rejected,
             sum(CASE WHEN accepted THEN coalesce(TRY_CAST(json_extract(data, '$.totalResults') AS BIGINT), 0) END)
               AS claimed,
             sum(CASE WHEN accepted THEN json_array_length(data, '$.articles') END) AS received
      FROM nv GROUP BY company),
sv AS (SELECT s.stock_symbol AS company, v.accepted, s.raw_data
       FROM (SELECT *, row_number() OVER () AS i FROM raw_stocks) s
       JOIN (SELECT *, row_number() OVER () AS i FROM ({price_feed.STOCK_VALIDATE_SQL})) v USING (i)),
p AS (SELECT company, count(*) AS responses, count(*) FILTER (WHERE accepted) AS accepted,
             count(*) FILTER (WHERE NOT accepted) AS rejected,
             sum(CASE WHEN accepted THEN
                   CASE WHEN json_type(raw_data, '$."Time Series (Daily)"') = 'OBJECT'
                        THEN len(json_keys(raw_data, '$."Time Series (Daily)"')) ELSE 0 END END) AS received
      FROM sv GROUP BY company)
SELECT t.company, 'news' AS feed, coalesce(n.responses, 0) AS responses, coalesce(n.accepted, 0) AS accepted,
       coalesce(n.rejected, 0) AS rejected, coalesce(n.claimed, 0) AS claimed, coalesce(n.received, 0) AS received
FROM t LEFT JOIN n USING (company)
UNION ALL
SELECT t.company, 'prices', coalesce(p.responses, 0), coalesce(p.accepted, 0), coalesce(p.rejected, 0),
       NULL, coalesce(p.received, 0)
FROM t LEFT JOIN p USING (company)
"""

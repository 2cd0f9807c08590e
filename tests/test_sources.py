import datetime as dt
import json

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from tickercast.functions.payloads import parse
from tickercast.plans import ingest_jobs
from tickercast.sources import ledger, news_feed, price_feed

CASES = [
    (ingest_jobs.news_validate_job, news_feed.NEWS_VALIDATE_SQL),
    (ingest_jobs.news_explode_job, news_feed.NEWS_EXPLODE_SQL),
    (ingest_jobs.parse_published_at_job, news_feed.PARSE_PUBLISHED_AT_SQL),
    (ingest_jobs.news_flatten_job, news_feed.NEWS_FLATTEN_SQL),
    (ingest_jobs.stock_validate_job, price_feed.STOCK_VALIDATE_SQL),
    (ingest_jobs.stock_land_raw_job, ingest_jobs.STOCK_LAND_RAW_SQL),
    (ingest_jobs.stock_explode_history_job, price_feed.STOCK_EXPLODE_HISTORY_SQL),
    (ingest_jobs.stock_latest_bar_job, price_feed.STOCK_LATEST_BAR_SQL),
    (ingest_jobs.latest_date_per_symbol_job, price_feed.LATEST_DATE_PER_SYMBOL_SQL),
    (ingest_jobs.stock_incremental_load_job, price_feed.STOCK_INCREMENTAL_LOAD_SQL),
    (ingest_jobs.ledger_register_job, ledger.LEDGER_REGISTER_SQL),
    (ingest_jobs.ledger_pending_job, ledger.LEDGER_PENDING_SQL),
    (ingest_jobs.ledger_mark_processed_job, ledger.LEDGER_MARK_PROCESSED_SQL),
    (ingest_jobs.table_create_append_job, ingest_jobs.TABLE_CREATE_APPEND_SQL),
    (ingest_jobs.model_store_write_job, ingest_jobs.MODEL_STORE_WRITE_SQL),
    (ingest_jobs.model_store_lookup_job, ingest_jobs.MODEL_STORE_LOOKUP_SQL),
    (ingest_jobs.ingest_report_job, ingest_jobs.INGEST_REPORT_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sources_match_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql))


def _reasons(spark, payloads, fn):
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    return [r.reason for r in df.select(fn(parse(df["data"])).alias("reason")).collect()]


def test_news_rejections(spark):
    payloads = [
        json.dumps({"status": "ok", "articles": [{"title": "Harbour reopens", "description": "Ships return after the storm"}]}),
        json.dumps({"status": "error", "message": "key not accepted"}),
        json.dumps({"status": "error"}),
        json.dumps({"status": "ok", "articles": []}),
        json.dumps({"status": "ok"}),
        '{"status": "ok", "articles": [',
        None,
        json.dumps({"status": "OK", "articles": [{}]}),
        '{"status": "ok", "articles": [{}]}] trailing',
        '{"status": "ok", "articles": [{}]}, 0] trailing',
        '{"status": "ok", "articles": [{}]} {}',
        ' {"status": "ok", "articles": [{}]}\n',
    ]
    assert _reasons(spark, payloads, news_feed.rejection_reason) == [
        None, "key not accepted", "Unknown error", "no articles", "no articles", "malformed", "malformed",
        "Unknown error", "malformed", "malformed", "malformed", None]


def test_payloads_are_parsed_once(spark):
    raw = spark.createDataFrame([("X", _payload([1, 2]), dt.datetime(2024, 1, 2))], "stock_symbol string, raw_data string, fetch_date timestamp")
    good, _ = price_feed.latest_bars(raw)
    plan = good._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parse_json") + plan.count("parsejson") == 1


def test_broken_lines_are_quarantined_whatever_they_hold(spark, scratch):
    # Made-up responses; the second line's time cannot be read, the third is cut off.
    text = _payload([1])
    lines = [json.dumps({"stock_symbol": "X", "fetch_date": time, "raw_data": text}) for time in ("2024-01-02T22:00:00.000000Z", "yesterday")]
    spark.createDataFrame([(line,) for line in [*lines, lines[0], lines[0][:40]]], "value string").write.text(f"{scratch}/landing")
    accepted, _ = ingest_jobs.ingest_stock_files(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/quarantine")
    assert [r.raw_data for r in accepted.collect()] == [text, text]
    assert sorted(r.raw_data for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == sorted([lines[1], lines[0][:40]])
    ingest_jobs.ingest_stock_files(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/raw").count() == spark.read.parquet(f"{scratch}/quarantine").count() == 2


def test_stock_rejections(spark):
    payloads = [
        json.dumps({"Information": "Thank you for using Alpha Vantage! Our standard API rate limit is 25 requests."}),
        json.dumps({"Information": "The service is in maintenance."}),
        json.dumps({"Error Message": "Invalid API call."}),
        "[1, 2]",
    ]
    assert _reasons(spark, payloads, price_feed.rejection_reason) == [
        "API Rate Limit Exceeded: Thank you for using Alpha Vantage! Our standard API rate limit is 25 requests.",
        None, "API Error: Invalid API call.", "malformed"]


def test_published_at_is_strict(spark):
    from tickercast.functions.time import parse_published_at

    texts = ["2024-09-03T10:00:00Z", "2024-09-03T10:00:00.123Z", "2024-09-03T10:00:00+02:00", "junk",
             "2024-9-03T10:00:00Z", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_published_at(df["s"]).alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 9, 3, 10, 0, 0)
    assert got[1:] == [None] * 6


def _payload(days, bad_volume=False):
    series = {f"2024-01-0{d}": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": f"{d}.5",
                                 "5. volume": "1.5" if bad_volume else "100"} for d in days}
    return json.dumps({"Meta Data": {}, "Time Series (Daily)": series})


def test_incremental_load_new_and_known_symbol(spark, scratch):
    raw = spark.createDataFrame(
        [("NEW", _payload([1, 2]), dt.datetime(2024, 1, 2, 22)), ("NEW", _payload([1, 2, 3, 4]), dt.datetime(2024, 1, 4, 22)),
         ("OLD", _payload([1, 2]), dt.datetime(2024, 1, 2, 22)), ("OLD", _payload([1, 2, 3, 4]), dt.datetime(2024, 1, 4, 22))],
        "stock_symbol string, raw_data string, fetch_date timestamp")
    clean = spark.createDataFrame([("OLD", dt.date(2023, 12, 29), 1.0, 1.0, 1.0, 1.0, 1)],
                                  "stock_symbol string, date date, open double, high double, low double,"
                                  " close double, volume bigint")
    clean.write.parquet(f"{scratch}/clean")
    added = ingest_jobs.stock_incremental_load(spark, raw, f"{scratch}/clean", f"{scratch}/rejected")
    rows = sorted((r.stock_symbol, r.date.day) for r in added.collect())
    assert [r for r in rows if r[0] == "NEW"] == [("NEW", 1), ("NEW", 1), ("NEW", 2), ("NEW", 2), ("NEW", 3), ("NEW", 4)]
    assert [r for r in rows if r[0] == "OLD"] == [("OLD", 2), ("OLD", 4)]
    assert spark.read.parquet(f"{scratch}/clean").count() == 9


def test_bad_bar_is_rejected(spark):
    raw = spark.createDataFrame([("X", _payload([1], bad_volume=True), dt.datetime(2024, 1, 1))],
                                "stock_symbol string, raw_data string, fetch_date timestamp")
    good, bad = price_feed.explode_history(raw)
    assert good.count() == 0 and bad.count() == 1


def test_ledger_register_pending_mark(spark):
    raw = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "unique_id string")
    led = spark.createDataFrame([("a", True), ("b", False)], "unique_id string, is_processed boolean")
    assert [r.unique_id for r in ledger.pending(raw, led).collect()] == ["b"]
    new = ledger.unregistered_ids(raw, led).collect()
    assert [(r.unique_id, r.is_processed) for r in new] == [("c", False)]
    led2 = led.unionByName(spark.createDataFrame(new))
    assert sorted(r.unique_id for r in ledger.pending(raw, led2).collect()) == ["b", "c"]
    marked = ledger.mark_processed(led2, ledger.pending(raw, led2))
    assert all(r.is_processed for r in marked.collect())


def test_news_ids_are_deterministic_and_distinct(spark, sf001):
    a = ingest_jobs.news_land_raw_job(spark, sf001).select("unique_id", "company", "fetch_date", "data")
    b = ingest_jobs.news_land_raw_job(spark, sf001).select("unique_id", "company", "fetch_date", "data")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("unique_id").distinct().count() == a.select("company", "fetch_date", "data").distinct().count()


def test_unknown_table_type_is_rejected(spark, scratch):
    from tickercast.sources import typed_tables

    with pytest.raises(ValueError):
        typed_tables.create_table(spark, "t_unknown", scratch, "widgets")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_news_search_matches_sql(spark, request, tables):
    from tickercast.operators import search

    d = request.getfixturevalue(tables)
    got = ingest_jobs.news_search_job(spark, d, as_of="2025-05-31")
    want = duck_rows(duck(d), search.NEWS_SEARCH_SQL_TEMPLATE.format(as_of="DATE '2025-05-31'"))
    assert_same_rows(spark_rows(got), want)


def test_news_backfill_matches_sql_and_reruns_clean(spark, sf001, scratch):
    from tickercast.operators import search

    got = ingest_jobs.news_backfill_job(spark, sf001, f"{scratch}/raw", f"{scratch}/q")
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), search.NEWS_BACKFILL_SQL))
    n = spark.read.parquet(f"{scratch}/raw").count()
    ingest_jobs.news_backfill_job(spark, sf001, f"{scratch}/raw", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/raw").count() == n


def test_search_whole_word_case_insensitive(spark):
    from tickercast.operators import search

    arts = spark.createDataFrame(
        [("u1", "QRVX rises; qrvx again", None, dt.datetime(2024, 1, 2, 12)),
         ("u2", "QRVXY is another ticker", "xQRVX too", dt.datetime(2024, 1, 2, 12)),
         ("u3", "QRVX outside the range", None, dt.datetime(2024, 1, 9, 12))],
        "url string, title string, description string, pub_date timestamp")
    req = spark.createDataFrame([("QRVX", dt.date(2024, 1, 1), dt.date(2024, 1, 3), None),
                                 ("QRVX", dt.date(2024, 1, 1), dt.date(2024, 1, 3), "de")],
                                "company string, from_date date, to_date date, language string")
    rows = search.news_search(req, arts, "2024-01-10").collect()
    assert [(r.url, r.hits, r.rank, r.language) for r in rows] == [("u1", 2, 1, "en")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_model_catalog_matches_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(ingest_jobs.model_catalog_job(spark, d)),
                     duck_rows(duck(d), ingest_jobs.MODEL_CATALOG_SQL))


def test_model_catalog_kinds_and_newest(spark):
    from tickercast.schemas import FEATURES, PROTOTYPE_FEATURES
    from tickercast.sources import typed_tables

    row = "company string, date date, model_name string, features array<string>, means array<double>, " \
          "scales array<double>, coefficients array<double>, intercept double, n_train bigint"
    full, proto = list(FEATURES), list(PROTOTYPE_FEATURES)
    models = spark.createDataFrame([
        ("AAA", dt.date(2025, 1, 2), "x", full, [0.0] * 8, [1.0] * 8, [0.0] * 8, 1.0, 5),
        ("AAA", dt.date(2025, 1, 2), "x", full, [0.0] * 8, [1.0] * 8, [0.0] * 8, 1.0, 5),   # a stored copy
        ("AAA", dt.date(2025, 1, 1), "y", full, [0.0] * 8, [1.0] * 8, [0.0] * 8, 1.0, 4),
        ("AAA", dt.date(2024, 12, 1), "z", proto, [0.0] * 4, [1.0] * 4, [0.0] * 4, 0.0, 3),
        ("BBB", dt.date(2025, 1, 1), "w", ["open"], [0.0], [1.0], [0.0], 0.0, 2),
    ], row)
    got = sorted((r["company"], str(r["date"]), r["model_name"], r["kind"], r["n_features"], r["is_newest"])
                 for r in typed_tables.list_models(models, full, proto).collect())
    assert got == [
        ("AAA", "2024-12-01", "AAA_model_2024-12-01", "prototype", 4, True),
        ("AAA", "2025-01-01", "AAA_model_2025-01-01", "full", 8, False),
        ("AAA", "2025-01-02", "AAA_model_2025-01-02", "full", 8, True),
        ("BBB", "2025-01-01", "BBB_model_2025-01-01", "other", 1, True),
    ]


def test_pending_reads_from_the_earliest_open_landing(spark):
    def t(y, m, d):
        return dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc)

    raw = spark.createDataFrame([("a", t(2025, 1, 1), "{}"), ("b", t(2025, 1, 5), "{}"),
                                 ("c", t(2025, 1, 9), "{}"), ("d", t(2025, 1, 3), "{}")],
                                "unique_id string, fetch_date timestamp, data string")
    led = spark.createDataFrame([("a", True), ("b", False), ("c", False), ("d", True)],
                                "unique_id string, is_processed boolean")
    got = ledger.pending(raw, led)
    assert sorted(r.unique_id for r in got.collect()) == ["b", "c"]
    assert "2025-01-05" in got._jdf.queryExecution().optimizedPlan().toString()
    # An open payload without a landing time: nothing may be skipped.
    odd = raw.unionByName(spark.createDataFrame([("e", None, "{}")], raw.schema))
    led_odd = led.unionByName(spark.createDataFrame([("e", False)], led.schema))
    assert sorted(r.unique_id for r in ledger.pending(odd, led_odd).collect()) == ["b", "c", "e"]


def test_search_for_terms_of_several_words(spark):
    from tickercast.operators import search

    day = dt.datetime(2024, 1, 2, 12)
    arts = spark.createDataFrame(
        [("u1", "Red Fox Inc. and red fox inc.", "fox red", day), ("u1", "Red Fox Inc. and red fox inc.", "fox red", day),
         ("u2", "red foxes", "Fox inc", day), ("u3", None, "the red fox inc.", day), (None, "RED FOX INC.", None, day)],
        "url string, title string, description string, pub_date timestamp")
    req = spark.createDataFrame([("Red Fox Inc.", day.date(), day.date(), "en"), ("fox", day.date(), day.date(), None)],
                                "company string, from_date date, to_date date, language string")
    rows = search.news_search(req, arts, "2024-01-10").collect()
    assert sorted((r.company, r.rank, r.url, r.hits) for r in rows) == [
        ("Red Fox Inc.", 1, "u1", 2), ("Red Fox Inc.", 2, "u3", 1), ("Red Fox Inc.", 3, None, 1),
        ("fox", 1, "u1", 3), ("fox", 2, "u2", 1), ("fox", 3, "u3", 1), ("fox", 4, None, 1)]

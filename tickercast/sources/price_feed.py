"""The daily-price feed: validate landed responses and turn their series into typed bars.

A normal response holds ``Meta Data`` and ``Time Series (Daily)``, an object
from ``yyyy-MM-dd`` to ``{"1. open", "2. high", "3. low", "4. close",
"5. volume"}`` with every value as text. Rate-limit replies and error replies
carry ``Information`` or ``Error Message`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickercast.functions import payloads as P

SERIES_KEY = "Time Series (Daily)"
# The provider's name, which marks its rate-limit notice.
RATE_LIMIT_MARKER = "Alpha Vantage"
BAR_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def rejection_reason(v: Column) -> Column:
    """Null for an accepted response, given as parsed payload, else why it is rejected."""
    info = P.string_field(v, "$.Information")
    error_text = F.coalesce(P.get(v, P.quoted("Error Message"), "string"), F.lit("null"))
    return (
        F.when(v.isNull() | ~P.is_object(v), F.lit("malformed"))
        .when(F.coalesce(info.contains(RATE_LIMIT_MARKER), F.lit(False)),
              F.concat(F.lit("API Rate Limit Exceeded: "), info))
        .when(P.has_key(v, "Error Message"), F.concat(F.lit("API Error: "), error_text))
    )


def judge_payloads(raw: DataFrame) -> DataFrame:
    """``raw`` with its parsed ``_payload``, ``accepted`` and ``reason`` added."""
    return P.with_payload(raw, "raw_data").withColumn("reason", rejection_reason(F.col(P.PARSED))).withColumn(
        "accepted", F.col("reason").isNull())


def validate_stocks(raw: DataFrame) -> DataFrame:
    return judge_payloads(raw).drop(P.PARSED)


def series(v: Column) -> Column:
    """The daily series of a parsed payload as ``map<date text, bar variant>``; null when absent or not an object."""
    return P.get(v, P.quoted(SERIES_KEY), "map<string,variant>")


def _typed_bar(entries: DataFrame) -> DataFrame:
    """Type the (date key, bar variant) entries in ``_k``/``_v`` and flag the valid ones."""
    text = {name: P.get(F.col("_v"), P.quoted(key), "string") for name, key in BAR_KEYS.items()}
    valid = F.col("_k").rlike(DATE_PATTERN) & F.try_to_date(F.col("_k"), "yyyy-MM-dd").isNotNull()
    for name in ["open", "high", "low", "close"]:
        valid = valid & F.coalesce(text[name].rlike(DECIMAL_PATTERN), F.lit(False))
    volume = F.expr("try_cast(_volume_text AS BIGINT)")
    valid = valid & F.coalesce(text["volume"].rlike(INTEGER_PATTERN), F.lit(False))
    typed = entries.select(
        "*",
        F.try_to_date(F.col("_k"), "yyyy-MM-dd").alias("date"),
        *[text[n].try_cast("double").alias(n) for n in ["open", "high", "low", "close"]],
        text["volume"].alias("_volume_text"),
    ).withColumn("volume", volume)
    return typed.withColumn("_valid", valid & F.col("volume").isNotNull())


BAR_COLUMNS = ["stock_symbol", "date", "open", "high", "low", "close", "volume"]


def split_bars(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid bars and rejected entries of a frame with ``stock_symbol, fetch_date, _k, _v``."""
    typed = _typed_bar(entries)
    good = typed.where("_valid").select(*BAR_COLUMNS)
    bad = typed.where(~F.col("_valid")).select(
        "stock_symbol", "fetch_date", F.col("_k").alias("date_key"), F.to_json(F.col("_v")).alias("bar"))
    return good, bad


def history_entries(raw: DataFrame) -> DataFrame:
    """Every (date key, bar) entry of each accepted payload's series."""
    accepted = judge_payloads(raw).where("accepted")
    return accepted.select("stock_symbol", "fetch_date",
                           F.explode(series(F.col(P.PARSED))).alias("_k", "_v"))


def latest_entries(raw: DataFrame) -> DataFrame:
    """The entry with the greatest date key (as text) of each accepted payload."""
    accepted = judge_payloads(raw).where("accepted").withColumn("_m", series(F.col(P.PARSED)))
    accepted = accepted.where(F.size(F.map_keys("_m")) > 0)
    newest = F.array_max(F.map_keys("_m"))
    return accepted.select("stock_symbol", "fetch_date", newest.alias("_k"), F.element_at("_m", newest).alias("_v"))


def explode_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_bars(history_entries(raw))


def latest_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_bars(latest_entries(raw))


def incremental_entries(raw: DataFrame, latest_dates: DataFrame) -> DataFrame:
    """All entries for a symbol without loaded bars, else the newest entry of each payload.

    ``latest_dates`` is ``stock_symbol, latest_date``. One explode serves both
    cases: a known symbol contributes a one-entry array per payload.
    """
    accepted = judge_payloads(raw).where("accepted").withColumn("_m", series(F.col(P.PARSED)))
    joined = accepted.join(latest_dates, "stock_symbol", "left")
    newest = F.array_max(F.map_keys("_m"))
    picked = F.when(F.col("latest_date").isNull(), F.map_entries("_m")).otherwise(
        F.when(F.size(F.map_keys("_m")) > 0,
               F.array(F.struct(newest.alias("key"), F.element_at("_m", newest).alias("value")))))
    return joined.select("stock_symbol", "fetch_date", F.inline(picked).alias("_k", "_v"))


def latest_date_per_symbol(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Newest loaded bar date of every symbol seen in the raw or clean table; null when none."""
    symbols = raw.select("stock_symbol", F.lit(None).cast("date").alias("date"))
    loaded = bars.select("stock_symbol", "date")
    return symbols.unionByName(loaded).groupBy("stock_symbol").agg(F.max("date").alias("latest_date"))


STOCK_VALIDATE_SQL = """
SELECT stock_symbol, fetch_date, reason IS NULL AS accepted, reason FROM (
  SELECT stock_symbol, fetch_date, CASE
    WHEN raw_data IS NULL OR NOT json_valid(raw_data) OR json_type(raw_data) <> 'OBJECT' THEN 'malformed'
    WHEN json_type(raw_data, '$.Information') = 'VARCHAR'
         AND contains(json_extract_string(raw_data, '$.Information'), 'Alpha Vantage')
      THEN 'API Rate Limit Exceeded: ' || json_extract_string(raw_data, '$.Information')
    WHEN list_contains(json_keys(raw_data), 'Error Message')
      THEN 'API Error: ' || coalesce(json_extract_string(raw_data, '$."Error Message"'), 'null')
  END AS reason
  FROM raw_stocks)
"""

ACCEPTED_STOCKS_SQL = """
SELECT * FROM raw_stocks
WHERE raw_data IS NOT NULL AND json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'
  AND NOT coalesce(json_type(raw_data, '$.Information') = 'VARCHAR'
                   AND contains(json_extract_string(raw_data, '$.Information'), 'Alpha Vantage'), false)
  AND NOT list_contains(json_keys(raw_data), 'Error Message')
"""

_BAR_VALUES_SQL = """
  stock_symbol, CAST(k AS DATE) AS date,
  CAST(json_extract_string(b, '$."1. open"') AS DOUBLE) AS open,
  CAST(json_extract_string(b, '$."2. high"') AS DOUBLE) AS high,
  CAST(json_extract_string(b, '$."3. low"') AS DOUBLE) AS low,
  CAST(json_extract_string(b, '$."4. close"') AS DOUBLE) AS close,
  CAST(json_extract_string(b, '$."5. volume"') AS BIGINT) AS volume
"""

_BAR_VALID_SQL = r"""
  regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(k, '%Y-%m-%d') IS NOT NULL
  AND coalesce(regexp_full_match(json_extract_string(b, '$."1. open"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
  AND coalesce(regexp_full_match(json_extract_string(b, '$."2. high"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
  AND coalesce(regexp_full_match(json_extract_string(b, '$."3. low"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
  AND coalesce(regexp_full_match(json_extract_string(b, '$."4. close"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
  AND coalesce(regexp_full_match(json_extract_string(b, '$."5. volume"'), '[+-]?[0-9]+'), false)
  AND TRY_CAST(json_extract_string(b, '$."5. volume"') AS BIGINT) IS NOT NULL
"""

STOCK_EXPLODE_HISTORY_SQL = f"""
WITH e AS (
  SELECT stock_symbol, unnest(json_keys(raw_data, '$."Time Series (Daily)"')) AS k, raw_data
  FROM ({ACCEPTED_STOCKS_SQL}) WHERE json_type(raw_data, '$."Time Series (Daily)"') = 'OBJECT'),
b AS (SELECT stock_symbol, k, json_extract(raw_data, '$."Time Series (Daily)"') -> ('$."' || k || '"') AS b FROM e)
SELECT {_BAR_VALUES_SQL} FROM b WHERE {_BAR_VALID_SQL}
"""

STOCK_LATEST_BAR_SQL = f"""
WITH e AS (
  SELECT stock_symbol, list_max(json_keys(raw_data, '$."Time Series (Daily)"')) AS k, raw_data
  FROM ({ACCEPTED_STOCKS_SQL}) WHERE json_type(raw_data, '$."Time Series (Daily)"') = 'OBJECT'),
b AS (SELECT stock_symbol, k, json_extract(raw_data, '$."Time Series (Daily)"') -> ('$."' || k || '"') AS b
      FROM e WHERE k IS NOT NULL)
SELECT {_BAR_VALUES_SQL} FROM b WHERE {_BAR_VALID_SQL}
"""

LATEST_DATE_PER_SYMBOL_SQL = """
SELECT stock_symbol, max(date) AS latest_date FROM (
  SELECT stock_symbol, CAST(NULL AS DATE) AS date FROM raw_stocks
  UNION ALL SELECT stock_symbol, date FROM price_bars)
GROUP BY stock_symbol
"""

STOCK_INCREMENTAL_LOAD_SQL = f"""
WITH l AS ({LATEST_DATE_PER_SYMBOL_SQL}),
a AS (SELECT s.*, l.latest_date FROM ({ACCEPTED_STOCKS_SQL}) s LEFT JOIN l USING (stock_symbol)
      WHERE json_type(raw_data, '$."Time Series (Daily)"') = 'OBJECT'),
e AS (
  SELECT stock_symbol, unnest(json_keys(raw_data, '$."Time Series (Daily)"')) AS k, raw_data FROM a
  WHERE latest_date IS NULL
  UNION ALL
  SELECT stock_symbol, list_max(json_keys(raw_data, '$."Time Series (Daily)"')) AS k, raw_data FROM a
  WHERE latest_date IS NOT NULL),
b AS (SELECT stock_symbol, k, json_extract(raw_data, '$."Time Series (Daily)"') -> ('$."' || k || '"') AS b
      FROM e WHERE k IS NOT NULL)
SELECT {_BAR_VALUES_SQL} FROM b WHERE {_BAR_VALID_SQL}
"""

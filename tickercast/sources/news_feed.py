"""The news feed: validate landed search responses, give them ids, and flatten articles.

A landed response is ``(company, fetch_date, data)`` with the provider's JSON
text in ``data``: ``status``, ``message``, ``totalResults`` and an ``articles``
array of ``source{id,name}, author, title, description, url, urlToImage,
publishedAt, content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickercast.functions import payloads as P
from tickercast.functions.time import parse_published_at

ARTICLE_FIELDS = {
    "source_id": "$.source.id",
    "source_name": "$.source.name",
    "author": "$.author",
    "title": "$.title",
    "description": "$.description",
    "url": "$.url",
    "url_to_image": "$.urlToImage",
    "published_at": "$.publishedAt",
    "content": "$.content",
}


def rejection_reason(v: Column) -> Column:
    """Null for an accepted response, given as parsed payload, else why it is rejected.

    Malformed or non-object JSON is ``malformed``; a status other than the
    string ``ok`` gives its string ``message`` or ``Unknown error``; a missing,
    non-array or empty ``articles`` gives ``no articles``.
    """
    articles = P.get(v, "$.articles", "array<variant>")
    return (
        F.when(v.isNull() | ~P.is_object(v), F.lit("malformed"))
        .when(F.coalesce(P.get(v, "$.status", "string") != "ok", F.lit(True)),
              F.coalesce(P.string_field(v, "$.message"), F.lit("Unknown error")))
        .when(articles.isNull() | (F.size(articles) == 0), F.lit("no articles"))
    )


def judge_payloads(raw: DataFrame) -> DataFrame:
    """``raw`` with its parsed ``_payload``, ``accepted`` and ``reason`` added."""
    return P.with_payload(raw, "data").withColumn("reason", rejection_reason(F.col(P.PARSED))).withColumn(
        "accepted", F.col("reason").isNull())


def validate_news(raw: DataFrame) -> DataFrame:
    """``raw`` with ``accepted`` and ``reason`` added."""
    return judge_payloads(raw).drop(P.PARSED)


def news_id(company: Column, fetch_date: Column, data: Column) -> Column:
    """A deterministic id of a landed response.

    SHA-256 of an unambiguous JSON encoding of the triple; the fetch time is
    encoded as epoch microseconds so the id does not depend on a time zone.
    """
    encoded = F.to_json(F.struct(company.alias("c"), F.unix_micros(fetch_date).alias("t"), data.alias("d")))
    return F.sha2(encoded, 256)


def with_news_id(landed: DataFrame) -> DataFrame:
    return landed.select(news_id(F.col("company"), F.col("fetch_date"), F.col("data")).alias("unique_id"),
                         "company", "fetch_date", "data")


def article_structs(v: Column) -> Column:
    """The ``articles`` array of a parsed response as structs of text fields; null when there is none."""
    articles = P.get(v, "$.articles", "array<variant>")
    return F.transform(articles, lambda a: F.struct(*[P.get(a, path, "string").alias(name)
                                                      for name, path in ARTICLE_FIELDS.items()]))


def parsed_payloads(raw: DataFrame) -> DataFrame:
    """One row per response: id, company, fetch time, ``accepted`` and its parsed ``articles``.

    Rejected responses keep their row with null articles, so a set of
    payloads can be marked handled from this frame alone; the JSON text is
    parsed here once and dropped.
    """
    checked = judge_payloads(raw)
    return checked.select("unique_id", "company", "fetch_date", "accepted",
                          F.when(F.col("accepted"), article_structs(F.col(P.PARSED))).alias("articles"))


def explode_parsed(parsed: DataFrame) -> DataFrame:
    """One row per article of the accepted rows of ``parsed_payloads``, fields as text."""
    exploded = parsed.where("accepted").select(
        "unique_id", "company", "fetch_date", F.posexplode("articles").alias("article_index", "a"))
    return exploded.select("unique_id", "company", "fetch_date", "article_index",
                           *[F.col(f"a.{name}").alias(name) for name in ARTICLE_FIELDS])


def explode_articles(raw: DataFrame) -> DataFrame:
    """One row per element of ``articles`` of each accepted response, fields as text."""
    return explode_parsed(parsed_payloads(raw))


def parse_publication_times(articles: DataFrame) -> DataFrame:
    return articles.select("unique_id", "article_index", "published_at",
                           parse_published_at(F.col("published_at")).alias("pub_date"))


def flatten_articles(articles: DataFrame) -> DataFrame:
    """Clean-news rows without scores: content, source id and image link are dropped."""
    return articles.select("author", "description", parse_published_at(F.col("published_at")).alias("pub_date"),
                           "title", "url", "source_name", "company")


NEWS_VALIDATE_SQL = """
SELECT unique_id, reason IS NULL AS accepted, reason FROM (
  SELECT unique_id, CASE
    WHEN data IS NULL OR NOT json_valid(data) OR json_type(data) <> 'OBJECT' THEN 'malformed'
    WHEN json_type(data, '$.status') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(data, '$.status') <> 'ok'
      THEN CASE WHEN json_type(data, '$.message') = 'VARCHAR' THEN json_extract_string(data, '$.message')
                ELSE 'Unknown error' END
    WHEN json_type(data, '$.articles') IS DISTINCT FROM 'ARRAY' OR json_array_length(data, '$.articles') = 0
      THEN 'no articles'
  END AS reason
  FROM raw_news)
"""

NEWS_EXPLODE_SQL = f"""
WITH ok AS (
  SELECT r.* FROM raw_news r JOIN ({NEWS_VALIDATE_SQL}) v USING (unique_id) WHERE v.accepted),
e AS (
  SELECT unique_id, company, fetch_date, CAST(i - 1 AS INTEGER) AS article_index,
         json_extract(data, '$.articles[' || (i - 1) || ']') AS a
  FROM ok, range(1, CAST(json_array_length(data, '$.articles') AS BIGINT) + 1) t(i))
SELECT unique_id, company, fetch_date, article_index,
  json_extract_string(a, '$.source.id') AS source_id, json_extract_string(a, '$.source.name') AS source_name,
  json_extract_string(a, '$.author') AS author, json_extract_string(a, '$.title') AS title,
  json_extract_string(a, '$.description') AS description, json_extract_string(a, '$.url') AS url,
  json_extract_string(a, '$.urlToImage') AS url_to_image, json_extract_string(a, '$.publishedAt') AS published_at,
  json_extract_string(a, '$.content') AS content
FROM e
"""

PUBLISHED_AT_SQL = """CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN try_strptime(published_at || '+0000', '%Y-%m-%dT%H:%M:%SZ%z') END"""

PARSE_PUBLISHED_AT_SQL = f"""
SELECT unique_id, article_index, published_at, {PUBLISHED_AT_SQL} AS pub_date FROM ({NEWS_EXPLODE_SQL})
"""

NEWS_FLATTEN_SQL = f"""
SELECT author, description, {PUBLISHED_AT_SQL} AS pub_date, title, url, source_name, company
FROM ({NEWS_EXPLODE_SQL})
"""

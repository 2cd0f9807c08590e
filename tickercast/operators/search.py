"""Answering news search requests from the clean article table.

A request ``(company, from_date, to_date, language)`` matches an article when
the search term occurs as a whole word, case-insensitively, in its title or
description, and the article's UTC day lies in the date range. Comparing every
request with every article would be a cross product; instead articles are
reduced to a word index: how often each one holds the first word of any term.
For terms of one word that count is the answer. Only articles that hold the
first word of a longer term have their text searched for the whole of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickercast.functions.time import as_date, utc_date, utc_midnight
from tickercast.operators.ranking import row_numbers

# Letters and digits; anything else separates words.
WORD_CHAR = r"[\p{L}\p{N}]"
NON_WORD = r"[^\p{L}\p{N}]+"
CORPUS_LANGUAGE = "en"


def resolve_requests(requests: DataFrame, as_of) -> DataFrame:
    """Distinct requests with null dates as ``as_of`` minus one day and null language as ``en``."""
    yesterday = F.date_sub(as_date(as_of), 1)
    return requests.select(
        "company",
        F.coalesce("from_date", yesterday).alias("from_date"),
        F.coalesce("to_date", yesterday).alias("to_date"),
        F.coalesce("language", F.lit(CORPUS_LANGUAGE)).alias("language"),
    ).distinct()


def _first_word(term: Column) -> Column:
    return F.element_at(F.filter(F.split(F.lower(term), NON_WORD), lambda w: F.length(w) > 0), 1)


def occurrences(text: Column, pattern: Column) -> Column:
    return F.coalesce(F.regexp_count(F.lower(text), pattern), F.lit(0))


def term_pattern(term: Column) -> Column:
    """Whole-word, literal pattern of a lower-cased term."""
    return F.concat(F.lit(f"(?<!{WORD_CHAR})\\Q"), F.lower(term), F.lit(f"\\E(?!{WORD_CHAR})"))


# First words of terms up to this many are broadcast to the tasks that index the articles.
BROADCAST_TERMS = 100_000


def _word_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each article holds each of the wanted words: (article, url, day, text_key, _word, hits).

    Texts stay where they are read: only ids travel with the words, and only wanted words are shuffled.
    """
    # Numbered before the words become rows, so that all words of an article share its number.
    words = docs.withColumn("article", F.monotonically_increasing_id()).select(
        "article", "url", "day", "text_key",
        F.explode(F.split(F.lower(F.concat_ws(" ", "title", "description")), NON_WORD)).alias("_word"))
    wanted = terms.select("_word").distinct()
    if wanted.count() <= BROADCAST_TERMS:
        wanted = F.broadcast(wanted)
    return words.join(wanted, "_word", "left_semi").groupBy("article", "url", "day", "text_key", "_word").agg(F.count("*").alias("hits"))


def _published(articles: DataFrame, first, last) -> DataFrame:
    """The articles of the days from first to last, by a filter that Parquet statistics can use."""
    if first is None or last is None:
        return articles.where(F.lit(False))
    return articles.where((F.col("pub_date") >= utc_midnight(as_date(first)))
                          & (F.col("pub_date") < utc_midnight(F.date_add(as_date(last), 1))))


def news_search(requests: DataFrame, articles: DataFrame, as_of) -> DataFrame:
    """One row per resolved request and matching url, ranked by hits then url.

    Matching articles without a url count as one result with a null url, ranked last among equal hits.
    """
    reqs = resolve_requests(requests, as_of).withColumn("_word", _first_word(F.col("company")))
    reqs = reqs.where((F.col("language") == CORPUS_LANGUAGE) & F.col("_word").isNotNull())
    span = reqs.agg(F.min("from_date").alias("first"), F.max("to_date").alias("last")).first()
    docs = _published(articles, span["first"], span["last"]).select(
        "url", "title", "description", utc_date(F.col("pub_date")).alias("day"), F.xxhash64("title", "description").alias("text_key"))
    key = ["company", "from_date", "to_date", "language"]
    found = _word_index(docs, reqs).join(reqs, "_word").where(F.col("day").between(F.col("from_date"), F.col("to_date")))
    is_word = F.lower("company") == F.col("_word")
    matched = found.where(is_word).select(*key, "url", "hits")
    if not reqs.where(~is_word).isEmpty():
        phrases = found.where(~is_word).select(*key, "text_key").distinct()
        pattern = term_pattern(F.col("company"))
        hits = occurrences(F.col("title"), pattern) + occurrences(F.col("description"), pattern)
        whole = docs.join(phrases, "text_key").where(F.col("day").between(F.col("from_date"), F.col("to_date")))
        matched = matched.unionByName(whole.select(*key, "url", hits.cast("bigint").alias("hits")).where("hits > 0"))
    per_url = matched.groupBy(*key, "url").agg(F.max("hits").alias("hits"))
    # A request for a heavily covered ticker over a long range can match a large share of all
    # articles, so its ranking is spread over several tasks rather than sorted in one.
    return row_numbers(per_url, key, [F.col("hits").desc(), F.col("url").asc_nulls_last()], "rank")


# Reference SQL ({as_of} is a date expression); it counts whole-word hits by splitting into words, which is exact for one-word terms.
NEWS_SEARCH_SQL_TEMPLATE = r"""
WITH r AS (
  SELECT DISTINCT company,
         coalesce(from_date, CAST({as_of} AS DATE) - INTERVAL 1 DAY)::DATE AS from_date,
         coalesce(to_date, CAST({as_of} AS DATE) - INTERVAL 1 DAY)::DATE AS to_date,
         coalesce(language, 'en') AS language
  FROM search_requests),
m AS (
  SELECT r.company, r.from_date, r.to_date, r.language, a.url,
         len(list_filter(regexp_split_to_array(lower(coalesce(a.title, '')), '[^\p{{L}}\p{{N}}]+'),
                         lambda x: x = lower(r.company))) +
         len(list_filter(regexp_split_to_array(lower(coalesce(a.description, '')), '[^\p{{L}}\p{{N}}]+'),
                         lambda x: x = lower(r.company))) AS hits
  FROM r JOIN news_articles a
    ON r.language = 'en' AND a.pub_date IS NOT NULL
   AND CAST(timezone('UTC', a.pub_date) AS DATE) BETWEEN r.from_date AND r.to_date),
u AS (SELECT company, from_date, to_date, language, url, max(hits) AS hits FROM m WHERE hits > 0
      GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY company, from_date, to_date, language
                                  ORDER BY hits DESC, url ASC NULLS LAST) AS INTEGER) AS rank
FROM u
"""


# Articles per landed response page, as a search provider pages its results.
PAGE_SIZE = 100


def dated_english_requests(requests: DataFrame) -> DataFrame:
    """Requests a backfill can run: both dates given, language English or unset."""
    return requests.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
                          & (F.col("language").isNull() | (F.col("language") == CORPUS_LANGUAGE)))


def backfill_payloads(requests: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Search each dated request; return a per-request summary and landed response pages.

    The summary has company, from_date, to_date, n_articles and the ranked
    urls. Responses are ``ok`` payloads of at most ``PAGE_SIZE`` ranked articles
    each, so no task ever holds more than a page of article text per request;
    they name the request's dates and their page, and are stamped as fetched at midnight UTC after
    ``to_date``, so every request has responses of its own, with ids that are stable across reruns.
    """
    reqs = dated_english_requests(requests)
    hits = news_search(reqs, articles, "1970-01-02")
    key = ["company", "from_date", "to_date"]
    summary = hits.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sort_array(F.collect_list(F.struct("rank", "url"))).alias("_ranked"),
    ).select(*key, "n_articles", F.col("_ranked.url").alias("urls"))
    article = F.struct(
        F.struct(F.lit(None).cast("string").alias("id"), F.col("source_name").alias("name")).alias("source"),
        "author", "title", "description", "url", F.lit(None).cast("string").alias("urlToImage"),
        F.date_format("pub_date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("publishedAt"),
        F.lit(None).cast("string").alias("content"))
    # A url can have several versions. Each request lands one that itself matches the request.
    span = reqs.agg(F.min("from_date").alias("first"), F.max("to_date").alias("last")).first()
    versions = _published(articles, span["first"], span["last"]).select(
        F.col("url").alias("version_url"), utc_date(F.col("pub_date")).alias("day"), article.alias("article"))
    pattern = term_pattern(F.col("company"))
    matching = hits.join(versions, hits["url"].eqNullSafe(versions["version_url"])).where(
        F.col("day").between(F.col("from_date"), F.col("to_date"))
        & (occurrences(F.col("article.title"), pattern) + occurrences(F.col("article.description"), pattern) > 0))
    ranked = matching.groupBy(*key, "rank").agg(F.min(F.struct("day", "article"))["article"].alias("article"))
    counts = summary.select(*key, "n_articles")
    pages = (ranked.withColumn("page", F.floor((F.col("rank") - 1) / PAGE_SIZE))
             .groupBy(*key, "page")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "article"))).alias("_items"))
             .join(counts, key))
    data = F.to_json(F.struct(F.lit("ok").alias("status"), F.col("n_articles").alias("totalResults"),
                              F.col("from_date").alias("from"), F.col("to_date").alias("to"), F.col("page").alias("page"),
                              F.col("_items.article").alias("articles")))
    fetched = utc_midnight(F.date_add("to_date", 1))
    landed = pages.select("company", fetched.alias("fetch_date"), data.alias("data"))
    return summary, landed


NEWS_BACKFILL_SQL = NEWS_SEARCH_SQL_TEMPLATE.format(as_of="DATE '1970-01-02'").replace(
    "FROM search_requests)",
    "FROM search_requests WHERE from_date IS NOT NULL AND to_date IS NOT NULL"
    " AND (language IS NULL OR language = 'en'))")
NEWS_BACKFILL_SQL = f"""
SELECT company, from_date, to_date, count(*) AS n_articles, list(url ORDER BY rank) AS urls
FROM ({NEWS_BACKFILL_SQL}) GROUP BY company, from_date, to_date
"""

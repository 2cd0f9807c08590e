"""Find credentials in documents, linking parts that are weak evidence alone.

Strong spans (assigned secrets, cloud access ids, long hexadecimal runs) are always
reported. User names, mixed-character tokens and service addresses are everyday text
by themselves; they are candidates that count only when the complementary parts of a
credential start within `REACH` characters of them.

Everything runs in the row of the document: an interval join of its candidate spans,
sorted by position, needs no shuffle and no key, and repeated or null ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm.frames import documents, fields_of, whole_row
from tickercast.session import prepare

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of at least 14 characters after AKIA, and a whole run of at least 16 hexadecimal digits.
ACCESS_ID = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
USER_NAME = r"""(?i:(?:user(?:_?name|_?id)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
MIXED_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
ENDPOINT = r"""(?i:https?|ftp|ssh|amqp|redis|mysql|mongodb|postgres(?:ql)?)://[^\s"'<>]{4,}"""

# Kinds in report order, with the part of a credential that each one is.
KINDS = ["assign", "access", "hex", "user", "token", "endpoint"]
N_STRONG = 3
IDENTIFIERS, SECRETS = (1, 3), (0, 2, 4)

REACH = 200
# No more spans than this can start within REACH characters on one side of a span:
# spans of one kind do not overlap and have at least 18, 18, 16, 8, 20 and 10 characters.
NEIGHBOURS = sum(REACH // shortest + 1 for shortest in (18, 18, 16, 8, 20, 10))

SPAN = "struct<start:int,kind:int,end:int>"


def spans_of(text: Column, pattern: str, kind: int, accept=None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points; `accept` filters matched texts.

    The text around the matches, split at them, gives their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    state = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("found"))
    state = F.struct(state["at"].alias("at"), F.coalesce(state["found"], F.array().cast(f"array<{SPAN}>")).alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = part["match"].isNotNull() if accept is None else part["match"].isNotNull() & accept(part["match"])
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(parts, state, step)["found"]).otherwise(none)


def _is_part(span: Column, kinds: tuple[int, ...]) -> Column:
    return span["kind"].isin(*kinds)


def _linked(spans: Column, span: Column, index: Column) -> Column:
    """Whether the complementary parts of a weak span start within its reach."""
    first = F.greatest(index + 1 - NEIGHBOURS, F.lit(1))
    around = F.filter(F.slice(spans, first, F.lit(2 * NEIGHBOURS + 1)),
                      lambda other: F.abs(other["start"] - span["start"]) <= REACH)
    apart = lambda other: (other["end"] <= span["start"]) | (other["start"] >= span["end"])
    near = lambda kinds: F.exists(around, lambda other: _is_part(other, kinds) & apart(other))
    return (F.when(_is_part(span, IDENTIFIERS), near(SECRETS))
            .when(_is_part(span, SECRETS), near(IDENTIFIERS))
            .otherwise(near(IDENTIFIERS) & near(SECRETS)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The documents with `secrets`: array of (start, kind, end), ordered by start, then kind.

    Positions are code points, ends exclusive. A null or empty text has none. A weak span
    that overlaps a strong one is part of it and not reported again. An input column named
    `secrets` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12
    mixed = lambda match: match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")
    found = [
        spans_of(text, ASSIGNMENT, 0, long_value), spans_of(text, ACCESS_ID, 1), spans_of(text, HEX_RUN, 2),
        spans_of(text, USER_NAME, 3), spans_of(text, MIXED_TOKEN, 4, mixed), spans_of(text, ENDPOINT, 5),
    ]
    rows = docs.select(whole_row(docs).alias("row"), F.col("text")).select(
        "row", F.array_sort(F.concat(*found)).alias("spans"))
    strong = lambda span: span["kind"] < N_STRONG
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    rows = rows.withColumn("strong", F.filter("spans", strong)).withColumn("spans", F.when(
        F.size("spans") > F.size("strong"),
        F.filter("spans", lambda s: strong(s) | ~F.exists("strong", lambda other: overlaps(s, other)))
    ).otherwise(F.col("spans")))
    linked = F.when(F.size("spans") > F.size("strong"), F.filter(
        "spans", lambda s, i: strong(s) | _linked(F.col("spans"), s, i))).otherwise(F.col("spans"))
    return rows.select(*fields_of("row", docs.columns, without=("secrets",)), linked.alias("secrets"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def secret_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of strong spans by kind, a digest of them, and all reported spans."""
    found = scan_secrets(documents(prepare(spark), tables_dir))
    strong = F.filter("secrets", lambda s: s["kind"] < N_STRONG)
    counts = [_count_of_kind(F.col("secrets"), kind).alias(f"n_{KINDS[kind]}") for kind in range(N_STRONG)]
    return found.select("doc_id", *counts, F.sha2(_listed(strong), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))

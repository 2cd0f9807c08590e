"""Expressions over raw API responses kept as JSON text.

Payloads are parsed once into Spark's VARIANT type. Unlike ``from_json`` with
a fixed schema, a variant keeps every well-formed part of a dirty response:
one odd element in an array does not null out its neighbours, and the type of
each field can be checked before it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """The payload as a variant; null for null or malformed JSON.

    The parser stops after the first value, so the text is read as an array with its own hash after it. Whatever follows
    the first value moves the hash from its place, and then the payload is malformed. Of a repeated key the last value
    counts (``session.RUNTIME_CONF``).
    """
    end = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "bigint") == end) & F.try_variant_get(v, "$[2]", "variant").isNull()
    # Bound to a variable, the parsed text is used three times but parsed once.
    return F.transform(F.array(whole), lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", "variant")))[0]


PARSED = "_payload"


def with_payload(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the parsed text of a column as ``_payload``.

    Parsing is by far the dearest step, and the optimizer copies an expression into every filter that uses it. It does
    not look into ``explode``, which here makes one row of each row.
    """
    return df.select("*", F.explode(F.array(parse(F.col(column)))).alias(PARSED))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """A field of a variant cast to ``type_``; null when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def json_type(v: Column, path: str) -> Column:
    """The JSON type of a field: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID for null."""
    return F.schema_of_variant(get(v, path))


def is_object(v: Column) -> Column:
    return get(v, "$", "map<string,variant>").isNotNull()


def string_field(v: Column, path: str) -> Column:
    """The field's value only when it is a JSON string."""
    return F.when(json_type(v, path) == "STRING", get(v, path, "string"))


def has_key(v: Column, key: str) -> Column:
    return F.map_contains_key(get(v, "$", "map<string,variant>"), F.lit(key))


def quoted(key: str) -> str:
    """A variant path step for a key with spaces or dots."""
    return '$["' + key + '"]'

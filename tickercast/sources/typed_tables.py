"""Typed Parquet tables: create if absent, append by column name, replace by key.

Tables are external Parquet tables in the session catalog, so their data lives
at a chosen location (the shared warehouse folder on a cluster) and survives
the session. Parquet accepts nulls in any column, so required columns are
checked here, inside the write, which fails and commits nothing on a bad row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickercast.operators.dedup import first_per_key
from tickercast.schemas import (
    CLEAN_NEWS_SCHEMA,
    MODEL_SCHEMA,
    PREDICTION_SCHEMA,
    PRICE_BAR_SCHEMA,
    RAW_NEWS_SCHEMA,
    RAW_STOCKS_SCHEMA,
)

TABLE_TYPES: dict[str, T.StructType] = {
    "news": CLEAN_NEWS_SCHEMA,
    "stocks": PRICE_BAR_SCHEMA,
    "predictions": PREDICTION_SCHEMA,
    "raw_news": RAW_NEWS_SCHEMA,
    "raw_stocks": RAW_STOCKS_SCHEMA,
}

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "raw_news": ["unique_id", "company", "fetch_date"],
    "raw_stocks": ["stock_symbol", "fetch_date"],
}


def schema_for(table_type: str) -> T.StructType:
    """The schema of a table type; the name is case-insensitive, an unknown one is an error."""
    key = table_type.strip().lower()
    if key not in TABLE_TYPES:
        raise ValueError(f"unknown table type {table_type!r}; expected one of {sorted(TABLE_TYPES)}")
    return TABLE_TYPES[key]


def create_table(spark: SparkSession, name: str, location: str, table_type: str) -> bool:
    """Create the external table ``name`` at ``location`` unless it exists; True when created."""
    schema = schema_for(table_type)
    if spark.catalog.tableExists(name):
        return False
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return True


def conform(df: DataFrame, table_type: str) -> DataFrame:
    """Select the table's columns by name, cast to its types, failing on a null required value."""
    schema = schema_for(table_type)
    required = set(REQUIRED_COLUMNS.get(table_type.strip().lower(), []))
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required column {field.name}"))).otherwise(c)
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def append_rows(spark: SparkSession, name: str, df: DataFrame, table_type: str) -> int:
    """Append ``df`` to table ``name`` matching columns by name; returns the appended row count."""
    counter = Observation(f"append_{name}")
    conform(df, table_type).observe(counter, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return int(counter.get.get("rows") or 0)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing path raises here
        return df
    except AnalysisException:
        return None


def model_rows(models: DataFrame) -> DataFrame:
    """Model rows keyed on (company, date) with the canonical name ``{company}_model_{yyyy-MM-dd}``."""
    named = models.withColumn(
        "model_name", F.concat(F.col("company"), F.lit("_model_"), F.date_format("date", "yyyy-MM-dd")))
    unique = first_per_key(named, ["company", "date"], ["intercept", "n_train"])
    return unique.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])


def write_models(spark: SparkSession, models: DataFrame, table_path: str) -> DataFrame:
    """Upsert model rows into the model table at ``table_path``, laid out by model date.

    Only the date partitions that receive rows are rewritten: their current
    rows minus the incoming keys, plus the incoming rows. The merged rows are
    checkpointed first, so the overwrite never reads the files it replaces.
    """
    incoming = model_rows(models)
    existing = read_if_exists(spark, table_path)
    if existing is None:
        merged = incoming
    else:
        existing = existing.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])
        touched = existing.join(incoming.select("date").distinct(), "date", "left_semi")
        kept = touched.join(incoming.select("company", "date"), ["company", "date"], "left_anti")
        merged = kept.unionByName(incoming).checkpoint(eager=True)
    # One writer per model date keeps each date partition to a single file.
    (merged.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(table_path))
    return read_models(spark, table_path)


def read_models(spark: SparkSession, table_path: str) -> DataFrame:
    stored = spark.read.parquet(table_path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])


def list_models(models: DataFrame, full_features: list[str], prototype_features: list[str]) -> DataFrame:
    """Every stored model, one per (company, date), with its kind and whether it is the newest.

    ``kind`` is ``full`` for the training features, ``prototype`` for the
    prototype's inputs and ``other`` for anything else; ``is_newest`` marks the
    company's newest model of that kind, the one a lookup loads today.
    """
    rows = model_rows(models)
    kind = (F.when(F.col("features") == F.array(*[F.lit(f) for f in full_features]), F.lit("full"))
            .when(F.col("features") == F.array(*[F.lit(f) for f in prototype_features]), F.lit("prototype"))
            .otherwise(F.lit("other")))
    listed = rows.select("model_name", "company", "date", kind.alias("kind"),
                         F.size("features").alias("n_features"), "n_train")
    newest = F.max("date").over(Window.partitionBy("company", "kind"))
    return listed.withColumn("is_newest", F.col("date") == newest)


def lookup_models(models: DataFrame, companies: DataFrame, as_of, fresh_features: list[str]) -> DataFrame:
    """Each company's newest model dated on or before ``as_of``, or a fresh all-zero one."""
    as_of_col = F.lit(str(as_of)).cast("date")
    newest = _newest_model(models, as_of_col)
    joined = companies.join(newest, "company", "left")
    found = F.col("model_name").isNotNull()
    zeros = F.array(*[F.lit(0.0) for _ in fresh_features])
    return joined.select(
        "company", found.alias("found"), "model_name", "date",
        F.when(found, F.col("features")).otherwise(F.array(*[F.lit(f) for f in fresh_features])).alias("features"),
        F.when(found, F.col("coefficients")).otherwise(zeros).alias("coefficients"),
        F.when(found, F.col("intercept")).otherwise(F.lit(0.0)).alias("intercept"),
        F.when(found, F.col("n_train")).otherwise(F.lit(0).cast("bigint")).alias("n_train"),
    )


def _newest_model(models: DataFrame, as_of_col) -> DataFrame:
    w = Window.partitionBy("company").orderBy(F.col("date").desc(), F.col("model_name").asc_nulls_last())
    dated = models.where(F.col("date") <= as_of_col)
    return dated.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


PRICE_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily bars from headed CSV (``Date,Open,High,Low,Close,Volume``) with a declared schema."""
    return (spark.read.schema(PRICE_CSV_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").csv(path))

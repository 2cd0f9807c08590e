"""The corpus pipeline: raw documents in, a deduplicated and mixed training corpus out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Stages are written as Parquet in the
shared folder and read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm.decontamination import mark_leaks
from tickercast.llm.frames import documents
from tickercast.llm.lines import drop_repeated_lines
from tickercast.llm.mixing import mix_sources
from tickercast.llm.near_duplicates import drop_near_duplicates
from tickercast.llm.quality import judge_quality
from tickercast.session import fresh_dir, prepare


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    prepare(spark)
    return judge_quality(docs).where("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that occur elsewhere; n_chars is the length of what is left."""
    prepare(spark)
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    benchmark = prepare(spark).read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources count for more, in random order."""
    prepare(spark)
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    store = fresh_dir(prepare(spark), "corpus")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs

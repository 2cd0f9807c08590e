"""Identify the language of texts with naive Bayes over hashed character n-grams.

Spark counts, per language, how often each hashed run of one to four characters occurs
in the labelled documents. The log-probability matrix has one row per hash bucket and
one column per language, so its size depends on the number of languages alone. Tasks
look up the rows of a text's n-grams and add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.frames import documents
from tickercast.session import prepare

LONGEST = 4
BUCKET_BITS = 16
# Languages a model may have; the matrix then takes at most 2 ** 16 * 1000 * 4 bytes.
MAX_LANGUAGES = 1000
UNKNOWN = "und"
SLICE_BYTES = 2 << 20


def _buckets(texts: W.TextBytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram at every character and the text offsets in characters.

    N-grams may reach into the next text at the end of one; those are given the bucket of the single
    character instead, so that nothing outside a text counts for it.
    """
    characters = np.frombuffer(W.lower_ascii(texts.data).tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    offsets = np.concatenate([[0], np.cumsum(W.sums_per_text((texts.data & 0xC0) != 0x80, texts.offsets))])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(characters))
    code = np.zeros(len(characters), dtype=np.uint64)
    single = None
    for length in range(1, LONGEST + 1):
        code[:len(code) - length + 1] = code[:len(code) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + characters[length - 1:] + np.uint64(length)
        buckets = ((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        single = buckets if single is None else single
        yield np.where(left >= length, buckets, single), offsets


def count_buckets(labelled: DataFrame) -> DataFrame:
    """Occurrences of each bucket in the texts of each language: (lang, bucket, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                text = batch["text"].filter(pc.equal(batch["lang"], lang))
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                for start, stop in W.slices(text, SLICE_BYTES):
                    for buckets, _ in _buckets(W.text_bytes(text[start:stop])):
                        total += np.bincount(buckets, minlength=len(total))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                ["lang", "bucket", "n"])

    return (labelled.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit_language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order and the matrix of log-probabilities (bucket, language), with add-one smoothing."""
    labelled = labelled.where("lang is not null")
    languages = [row["lang"] for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages.sort()
    counts = count_buckets(labelled).toPandas()
    totals = np.ones((1 << BUCKET_BITS, len(languages)))
    totals[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))] += counts["n"]
    return languages, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def _posterior(texts: W.TextBytes, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the most probable language and its probability, all languages being equally likely before."""
    scores = np.zeros((len(texts), matrix.shape[1]))
    for buckets, offsets in _buckets(texts):
        for column in range(matrix.shape[1]):
            scores[:, column] += W.sums_per_text(matrix[:, column][buckets], offsets)
    best = scores.argmax(axis=1)
    return best, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)


def predict_language(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> Column:
    """A struct (lang_pred, score) from the column `text` alone.

    A null text or one without a letter is `und` with score 0, as is any text if the model has no language.
    Ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, np.asfortranarray(matrix)))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(text: pa.Array) -> pa.Array:
        names, table = model.value
        best, score = np.zeros(len(text), dtype=int), np.zeros(len(text))
        lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if names:
            for start, stop in W.slices(text, SLICE_BYTES):
                best[start:stop], score[start:stop] = _posterior(W.text_bytes(text[start:stop]), table)
        else:
            lettered[:] = False
        labels = pa.array([*names, UNKNOWN], pa.string()).take(pa.array(np.where(lettered, best, len(names))))
        return pa.StructArray.from_arrays([labels, pa.array(np.where(lettered, score, 0.0))], ["lang_pred", "score"])

    return predict(docs["text"])


def language_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out fifth.

    The fifth is chosen by the checksum of doc_id; a document without an id is neither held out nor learned from.
    """
    docs = documents(prepare(spark), tables_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    languages, matrix = fit_language_model(docs.where(fold != 0))
    return docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                       predict_language(docs, languages, matrix).alias("found")).select("doc_id", "held_out", "found.*")

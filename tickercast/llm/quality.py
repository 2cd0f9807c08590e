"""Reject documents by plain counts and by the perplexity of a character n-gram model.

The model is a modified Kneser-Ney model of four bytes of UTF-8 text. Every letter, digit, mark and
byte of another script counts as itself. Spark counts the n-grams of all documents. Four bytes are at most four
characters, so their number levels off, and the model that is built from the counts and sent to the tasks
stays small while the corpus grows.

Text that repeats itself has a low perplexity and noise a high one. What is normal
differs by language, so each language has its own lower and upper bound, taken from all
of its documents. A mark that follows every word is easily predicted, so texts full of marks are rejected by their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.frames import documents, fields_of, join_lookup, whole_row
from tickercast.session import prepare

ORDER = 4
SYMBOLS = 256
SPACE = 0x20

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_SYMBOLS_PERCENT = 10
# How far a language's band reaches beyond its first and last tenth, in widths between the two. The
# perplexity of a short text varies more, so its margin grows with the root of 1 + SHORT_TEXT / length.
BAND_MARGIN = 0.6
SHORT_TEXT = 1000
# Each byte of a slice takes dozens of bytes in arrays, in every worker of an executor at once.
SLICE_BYTES = 1 << 20

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


_IS_MARK = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngram_codes(texts: W.TextBytes) -> np.ndarray:
    """For every byte, the number made of it and the three before it; texts begin after white space."""
    lengths = np.diff(texts.offsets)
    place = np.arange(len(texts.data)) + (ORDER - 1) * (1 + np.repeat(np.arange(len(texts)), lengths))
    padded = np.full(len(texts.data) + (ORDER - 1) * (len(texts) + 1), SPACE, dtype=np.uint32)
    padded[place] = texts.data
    codes = padded[:len(padded) - ORDER + 1].copy()
    for shift in range(1, ORDER):
        codes *= SYMBOLS
        codes += padded[shift:len(padded) - ORDER + 1 + shift]
    return codes[place - ORDER + 1]


def ngram_totals(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts and how often each occurs."""
    parts = [np.unique(ngram_codes(W.text_bytes(text[start:stop])), return_counts=True) for start, stop in W.slices(text, SLICE_BYTES)]
    if not parts:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    codes, of = np.unique(np.concatenate([codes for codes, _ in parts]), return_inverse=True)
    totals = np.zeros(len(codes), dtype=np.int64)
    np.add.at(totals, of, np.concatenate([counts for _, counts in parts]))
    return codes, totals


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts: (code, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, totals = ngram_totals(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(totals)], ["code", "n"])

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModel:
    """N-grams of each order, longest first: sorted codes with log10 probabilities, sorted contexts with backoffs."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_probabilities(self, codes: np.ndarray, level: int = 0) -> np.ndarray:
        codes = codes.astype(np.uint32, copy=False)
        if level == len(self.orders):
            return np.full(len(codes), -np.log10(SYMBOLS), dtype=np.float32)
        ngrams, scores, contexts, backoffs = self.orders[level]
        if not len(ngrams):
            return self.log_probabilities(codes, level + 1)
        found = np.minimum(np.searchsorted(ngrams, codes), len(ngrams) - 1)
        out = scores[found]
        missing = np.flatnonzero(ngrams[found] != codes)
        if len(missing):
            rest = codes[missing]
            known = np.minimum(np.searchsorted(contexts, rest // SYMBOLS), len(contexts) - 1)
            weight = np.where(contexts[known] == rest // SYMBOLS, backoffs[known], 0)
            out[missing] = weight + self.log_probabilities(rest % SYMBOLS ** (ORDER - 1 - level), level + 1)
        return out

    def score_all(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability at every position, looking up each distinct n-gram once."""
        distinct, of = np.unique(codes, return_inverse=True)
        return self.log_probabilities(distinct)[of]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from the numbers of counts 1 to 4."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], [0, .01, .01, .01],
                   [0, .99, 1.99, 2.99])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """The interpolated model of counted n-grams.

    Shorter n-grams count the distinct symbols seen before them instead of their occurrences.
    """
    levels = []
    order = np.argsort(codes)
    codes, counts = codes[order].astype(np.int64), counts[order]
    for length in range(ORDER, 0, -1):
        levels.append((codes, counts))
        codes, counts = np.unique(codes % SYMBOLS ** (length - 1), return_counts=True)
    model = CharacterModel([])
    for level in range(ORDER - 1, -1, -1):
        codes, counts = levels[level]
        discount = _discounts(counts)[np.minimum(counts, 3)]
        contexts, of = np.unique(codes // SYMBOLS, return_inverse=True)
        totals = np.bincount(of, counts, minlength=len(contexts))
        backoff = np.bincount(of, discount, minlength=len(contexts)) / np.maximum(totals, 1)
        lower = 10.0 ** model.log_probabilities(codes % SYMBOLS ** (ORDER - 1 - level), 0) if level < ORDER - 1 \
            else np.full(len(codes), 1 / SYMBOLS)
        scores = np.log10((counts - discount) / totals[of] + backoff[of] * lower) if len(codes) else np.zeros(0)
        model.orders.insert(0, (codes.astype(np.uint32), scores.astype(np.float32), contexts.astype(np.uint32),
                                np.log10(np.maximum(backoff, 1e-12)).astype(np.float32)))
        model = CharacterModel(model.orders)
    return model


def _measure(texts: W.TextBytes, model: CharacterModel) -> list[np.ndarray]:
    """The measures of each text, in the order of MEASURES."""
    words = W.find_words(texts)
    characters = (texts.data & 0xC0) != 0x80
    between = W.is_separator(texts.data)
    salt = W.mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))

    windows = W.window_hashes(words.hashes, REPEAT_WINDOW)
    keys = windows ^ salt[words.text_of[:len(windows)]]
    whole = W.whole_windows(words, REPEAT_WINDOW)
    repeated = whole & W.is_in(keys, W.repeated_values(keys[whole]))
    covered = W.covered_by_windows(repeated, REPEAT_WINDOW) if len(windows) else np.zeros(len(words.hashes), bool)

    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.union1d(breaks + 1, texts.offsets[:-1])
    starts = starts[starts < len(texts.data)]
    starts = starts[texts.data[starts] != 0x0A]
    stops = np.union1d(breaks, texts.offsets[1:])
    ends = stops[np.searchsorted(stops, starts, side="right")]
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    text_of_line = np.searchsorted(texts.offsets, starts, side="right") - 1
    lines = W.segment_hashes(texts.data, starts, ends) ^ salt[text_of_line]
    first = np.unique(lines, return_index=True)[1]
    later = np.bincount(text_of_line, minlength=len(texts)) - np.bincount(text_of_line[first], minlength=len(texts))

    size = np.diff(texts.offsets)
    score = W.sums_per_text(model.score_all(ngram_codes(texts)), texts.offsets)
    return [np.diff(words.first), W.sums_per_text(characters & ~between, texts.offsets),
            W.sums_per_text(_IS_MARK[texts.data], texts.offsets), later,
            W.sums_per_text(covered, words.first), -score / np.maximum(size, 1)]


def measure_quality(docs: DataFrame) -> DataFrame:
    """The documents with a struct column `measures`, after fitting the character model on all of them."""
    counted = count_ngrams(docs).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(kneser_ney(counted["code"].to_numpy(), counted["n"].to_numpy()))

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measures(text: pa.Array) -> pa.Array:
        parts = [_measure(W.text_bytes(text[start:stop]), model.value) for start, stop in W.slices(text, SLICE_BYTES)]
        names = [field.split()[0] for field in MEASURES.split(", ")]
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c if c.dtype.kind == "f" else c.astype(np.int64)) for c in columns], names)

    return docs.select(whole_row(docs).alias("row"), docs["lang"].alias("lang"), measures(docs["text"]).alias("measures"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The documents with their measures, `base_failed` and `kept`.

    A document fails the base rules with fewer than 20 words or with more than 30 % of its
    words in repeated 8-word windows; a null or empty text therefore fails. Others are kept
    if they have at most one of the marks #*$%&|<> for every ten words and their perplexity per character
    lies in the band of their language; documents without a language share a band. Input columns with the names of the results are replaced.
    """
    measured = measure_quality(docs)
    score = F.col("measures.log_perplexity")
    bands = (
        measured.groupBy("lang")
        .agg(F.percentile_approx(F.when(F.col("measures.n_words") > 0, score), [0.1, 0.9], 10_000).alias("tenths"))
        .select("lang", F.element_at("tenths", 1).alias("first"), F.element_at("tenths", 2).alias("last"))
    )
    margin = BAND_MARGIN * (F.col("last") - F.col("first")) * F.sqrt(1 + SHORT_TEXT / F.greatest(F.col("measures.word_chars"), F.lit(1)))
    in_band = score.between(F.col("first") - margin, F.col("last") + margin)
    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measures.n_words"))
    few_symbols = 100 * F.col("measures.n_symbols") <= MAX_SYMBOLS_PERCENT * F.col("measures.n_words")
    added = [field.split()[0] for field in MEASURES.split(", ")]
    return (
        join_lookup(measured, bands, "lang")
        .select(*fields_of("row", docs.columns, without=(*added, "base_failed", "kept")), "measures.*",
                failed.alias("base_failed"), (~failed & few_symbols & in_band).alias("kept"))
    )


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts, the perplexity and the verdict, without its text."""
    return judge_quality(documents(prepare(spark), tables_dir)).drop("text", "lang", "source", "n_chars")

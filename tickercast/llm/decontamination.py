"""Find benchmark passages in documents, allowing for a few edits.

Benchmark texts are cut into pieces of 100 characters that start every 25 characters, so a quote of 124
characters from anywhere in a text holds a whole piece. Two strings that differ by at most k edits share
at least n - k * q of the n runs of q characters (q-grams) of either one, on neighbouring diagonals: the
difference between the places of a q-gram in text and piece moves by at most k. Shared q-grams are
therefore counted in overlapping bands of diagonals, and only regions that reach the bound are aligned.

The benchmark is the query set: it is searched in blocks of bounded size against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.frames import documents, fields_of, whole_row
from tickercast.session import prepare

Q = 10
PIECE = 100
STEP = 25
MAX_EDIT_RATE = 0.06
BLOCK_CHARACTERS = 2 << 20
SLICE_BYTES = 2 << 20
FILTER_BITS = 22
LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def _characters(texts: W.TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A to Z in lower case and white space as spaces, and the offset of each text."""
    data = W.lower_ascii(texts.data)
    data[W.is_separator(data)] = 0x20
    offsets = np.concatenate([[0], np.cumsum(W.sums_per_text((data & 0xC0) != 0x80, texts.offsets))])
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32), offsets


def _qgrams(characters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of Q characters."""
    return W.window_hashes(characters.astype(np.uint64) + np.uint64(1), Q)


@dataclass
class Pieces:
    """Benchmark pieces with an index of their q-grams, sorted by hash."""

    items: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def index_pieces(items: list[tuple[int, str]]) -> Pieces:
    """Cut benchmark texts into pieces and index them.

    Pieces overlap, and the last one ends with its text. Texts of fewer than Q
    characters have no q-gram and match nothing.
    """
    ids, texts = [], []
    for item, text in items:
        characters, _ = _characters(W.text_bytes(pa.array([text.strip()])))
        if len(characters) >= Q:
            last = max(0, len(characters) - PIECE)
            for start in [*range(0, last, STEP), last]:
                ids.append(item)
                texts.append(characters[start:start + PIECE])
    n = np.array([len(t) - Q + 1 for t in texts], dtype=np.int64)
    lengths = n + Q - 1
    edits = np.minimum((lengths * MAX_EDIT_RATE).astype(np.int64), (n - 1) // Q)
    grams = np.concatenate([_qgrams(t) for t in texts]) if texts else np.zeros(0, np.uint64)
    owner, place = np.repeat(np.arange(len(texts)), n), np.concatenate([np.arange(k) for k in n] or [n])
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << FILTER_BITS, dtype=bool)
    present[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return Pieces(np.array(ids, dtype=object), texts, edits, n - edits * Q, grams[order], owner[order], place[order], present)


def align(piece: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn the piece into a substring of the region, and where that substring ends."""
    for start in np.flatnonzero(region[:max(len(region) - len(piece) + 1, 0)] == piece[0]):
        if np.array_equal(region[start:start + len(piece)], piece):
            return 0, int(start) + len(piece)
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, character in enumerate(piece, 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (region != character), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _regions(pieces: Pieces, grams: np.ndarray, text_of: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """(text, piece, first diagonal) of the bands that share enough q-grams with a piece."""
    at = np.flatnonzero(pieces.filter[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] & inside)
    first = np.searchsorted(pieces.grams, grams[at], side="left")
    count = np.searchsorted(pieces.grams, grams[at], side="right") - first
    at, first, count = at[count > 0], first[count > 0], count[count > 0]
    entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = np.repeat(at, count)
    piece = pieces.owner[entry]
    diagonal = at - pieces.place[entry] + PIECE
    step = pieces.edits[piece] + 1
    band = diagonal // step
    # Each diagonal lies in two bands of twice the step, so any step + 1 neighbours share one.
    keys = np.concatenate([band, band - 1]) * len(pieces.texts) + np.concatenate([piece, piece])
    texts = np.concatenate([text_of[at], text_of[at]])
    order = np.argsort(keys, kind="stable")
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(new)
    shared = np.diff(np.append(starts, len(keys)))
    piece = keys[starts] % max(len(pieces.texts), 1)
    enough = shared >= pieces.least[piece]
    starts, piece = starts[enough], piece[enough]
    return np.stack([texts[starts], piece, keys[starts] // max(len(pieces.texts), 1) * (pieces.edits[piece] + 1) - PIECE], axis=1)


def find_leaks(texts: W.TextBytes, pieces: Pieces) -> list[list[dict]]:
    """For each text the best match of every benchmark text found in it."""
    characters, offsets = _characters(texts)
    found: list[dict] = [{} for _ in range(len(texts))]
    grams = _qgrams(characters)
    if len(grams) and len(pieces.texts):
        text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(grams)]
        inside = np.arange(len(grams)) + Q <= offsets[1:][text_of]
        for text, piece, diagonal in _regions(pieces, grams, text_of, inside):
            wanted, k = pieces.texts[piece], int(pieces.edits[piece])
            start = max(int(offsets[text]), int(diagonal) - k)
            stop = min(int(offsets[text + 1]), int(diagonal) + 2 * (k + 1) + len(wanted) + k)
            item = pieces.items[piece]
            if item in found[text] and not found[text][item]["edits"]:
                continue
            edits, end = align(wanted, characters[start:stop])
            if edits <= k and (item not in found[text] or edits < found[text][item]["edits"]):
                end += start - int(offsets[text])
                found[text][item] = {"item_id": item, "start": max(0, end - len(wanted)), "end": end, "edits": edits}
    return [sorted(matches.values(), key=lambda m: (m["start"], m["end"])) for matches in found]


def _search(index: Broadcast) -> Callable[[pa.Array], pa.Array]:
    """A function that finds the leaks of a broadcast block of pieces in a column of texts."""
    fields = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])

    def search(text: pa.Array) -> pa.Array:
        leaks = [leak for start, stop in W.slices(text, SLICE_BYTES)
                 for leak in find_leaks(W.text_bytes(text[start:stop]), index.value)]
        return pa.array(leaks, pa.list_(fields))

    return search


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with `leaks`: the benchmark texts that occur in them, with the place and edits of the best piece.

    Case and kinds of white space are ignored; places are in characters. A null or empty text has no
    leaks, and null or very short benchmark texts are in none. An input column named `leaks` is replaced.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = sc.broadcast(index_pieces([(row["item_id"], row["text"]) for row in rows]))

        found.append(F.arrow_udf(_search(index), LEAKS)(docs["text"]))
    return docs.select(whole_row(docs).alias("row"), F.concat(*found).alias("leaks")).select(
        *fields_of("row", docs.columns, without=("leaks",)), "leaks")


def leak_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark text found in a document: doc_id, item_id, start, end, edits."""
    docs = documents(prepare(spark), tables_dir).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")

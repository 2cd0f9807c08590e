"""Remove passages of 50 words or more that already occur in an earlier document.

A first pass counts passages in a count-min sketch. Counting all 50-word windows would
fill any sketch, so a window is counted by its anchor: its 8-word run with the smallest hash. Equal
windows have equal anchors, so the count of an anchor is never below that of its windows,
and neither are the sums in the merged sketch. The second pass groups exactly, by 128-bit
hashes, only the windows whose anchor may occur twice; none that repeats is lost.

The sketch has a fixed size. In a corpus too large for it more windows reach the exact
pass, which costs time but changes nothing in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickercast.llm import words as W
from tickercast.llm.chunks import rest_of, with_chunks
from tickercast.llm.frames import documents
from tickercast.session import prepare

WINDOW = 50
ANCHOR = 8
SKETCH_ROWS = 2
SKETCH_WIDTH = 1 << 25
BLOCK_CELLS = 1 << 18
NO_ID = np.iinfo(np.int64).max
SLICE_BYTES = 4 << 20


def _anchors(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """For every window start, the smallest hash of an 8-word run in the window and where that run starts."""
    least = W.window_hashes(words.hashes, ANCHOR)
    span = WINDOW - ANCHOR + 1
    # The place rides in the low bits, so one minimum yields both; equal windows keep equal high bits.
    place_bits = np.uint64(24)
    place = np.arange(len(least), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    least = (least >> place_bits << place_bits) | place
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - span + width], least[span - width:])
    return least >> place_bits, least & np.uint64((1 << 24) - 1)


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """The cell of each anchor in each row of the sketch."""
    return [(W.mix(anchors + np.uint64(row << 48)) % np.uint64(SKETCH_WIDTH)).astype(np.int64) + row * SKETCH_WIDTH
            for row in range(SKETCH_ROWS)]


def repeated_cells(docs: DataFrame) -> np.ndarray:
    """One bit per cell of the merged sketch: whether its count is above one."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"], SLICE_BYTES):
                words = W.find_words(W.text_bytes(batch["text"][start:stop]))
                if len(words.hashes) < WINDOW:
                    continue
                anchors, places = _anchors(words)
                whole = W.whole_windows(words, WINDOW)
                anchors, places = anchors[whole], places[whole]
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (places[1:] != places[:-1]) | (anchors[1:] != anchors[:-1])
                cells, counts = np.unique(np.concatenate(_cells(anchors[new])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(np.minimum(counts, 2).astype(np.int32))],
                                                 ["cell", "n"])

    counted = docs.select("text").mapInArrow(sketch, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    # Only packed blocks of bits reach the driver: SKETCH_ROWS * SKETCH_WIDTH / 8 bytes at most, whatever the corpus.
    def pack(cells: pa.Table) -> pa.Table:
        block = cells["block"][0].as_py()
        flags = np.zeros(BLOCK_CELLS, dtype=bool)
        flags[cells["cell"].to_numpy() - block * BLOCK_CELLS] = True
        return pa.table({"block": pa.array([block], pa.int32()), "bits": pa.array([np.packbits(flags).tobytes()])})

    blocks = counted.where("n > 1").select(F.floor(F.col("cell") / BLOCK_CELLS).cast("int").alias("block"), "cell").groupBy("block").applyInArrow(
        pack, "block int, bits binary")
    bits = np.zeros((SKETCH_ROWS * SKETCH_WIDTH // BLOCK_CELLS, BLOCK_CELLS // 8), dtype=np.uint8)
    for row in blocks.collect():
        bits[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _may_repeat(words: W.Words, repeated: np.ndarray) -> np.ndarray:
    """The starts of the whole windows whose anchor is estimated to occur twice."""
    if len(words.hashes) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    anchors, _ = _anchors(words)
    starts = np.flatnonzero(W.whole_windows(words, WINDOW))
    twice = np.ones(len(starts), dtype=bool)
    for cells in _cells(anchors[starts]):
        twice &= (repeated[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
    return starts[twice]


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def window_owners(chunked: DataFrame, repeated) -> DataFrame:
    """For each chunk, its repeated windows and the smallest doc_id they start in: (chunk, window, owner).

    Windows that no document of the chunk has to give up are left out.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chunks = _ids(batch["doc_id"]), batch["chunk"].to_numpy()
            for start, stop in W.slices(batch["text"], SLICE_BYTES):
                words = W.find_words(W.text_bytes(batch["text"][start:stop]))
                starts = _may_repeat(words, repeated.value)
                if not len(starts):
                    continue
                text = words.text_of[starts] + start
                window = W.window_hashes(words.hashes, WINDOW)[starts]
                check = W.window_hashes(W.mix(words.hashes + np.uint64(1)), WINDOW)[starts]
                order = np.argsort(window ^ W.mix(chunks[text].astype(np.uint64)))
                window, check, text = window[order], check[order], text[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (window[1:] != window[:-1]) | (chunks[text[1:]] != chunks[text[:-1]])
                groups = np.flatnonzero(new)
                first, last = np.minimum.reduceat(ids[text], groups), np.maximum.reduceat(ids[text], groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks[text[groups]]), pa.array(window[groups].view(np.int64)), pa.array(check[groups].view(np.int64)),
                     pa.array(first), pa.array(last)], ["chunk", "window", "check", "first", "last"])

    found = chunked.mapInArrow(windows, "chunk int, window long, check long, first long, last long")
    everywhere = Window.partitionBy("window", "check")
    return (found.withColumn("owner", F.min("first").over(everywhere)).where("owner < last")
            .select("chunk", "window", "owner"))


def _without_repeats(docs: pa.Table, owners: pa.Table) -> pa.Table:
    """The documents of a chunk with the words of windows owned by earlier documents taken out."""
    window = owners["window"].to_numpy().view(np.uint64)
    order = np.lexsort((owners["owner"].to_numpy(), window))
    window, owner = window[order], owners["owner"].to_numpy()[order]
    text = docs["text"].combine_chunks()
    ids = _ids(docs["doc_id"])
    texts, n_words, n_removed = [], [], []
    for start, stop in W.slices(text, SLICE_BYTES):
        data = W.text_bytes(text[start:stop])
        words = W.find_words(data)
        removed = np.zeros(len(words.hashes), dtype=bool)
        if len(window) and len(removed) >= WINDOW:
            hashes = W.window_hashes(words.hashes, WINDOW)
            at = np.minimum(np.searchsorted(window, hashes), len(window) - 1)
            earlier = (window[at] == hashes) & (owner[at] < ids[start:stop][words.text_of[:len(hashes)]])
            removed = W.covered_by_windows(earlier & W.whole_windows(words, WINDOW), WINDOW)
        texts.append(W.join_words(data, words, ~removed))
        n_words.append(np.diff(words.first))
        n_removed.append(W.sums_per_text(removed, words.first))
    return pa.table({
        "doc_id": docs["doc_id"], "text": pa.chunked_array(texts, pa.string()),
        "n_words": pa.array(np.concatenate(n_words).astype(np.int64)),
        "n_removed": pa.array(np.concatenate(n_removed).astype(np.int64)), "rest": docs["rest"]})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed, `n_words` before and `n_removed`.

    Every word covered by a window of 50 words that also starts in a document with a smaller doc_id is
    removed; what is left is joined by single spaces. A null text becomes an empty one. Documents without
    a doc_id come after all others and keep what only they share. Input columns named `n_words` or
    `n_removed` are replaced.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs))
    # Windows are found where the documents lie, so the texts are shuffled only once.
    chunked, n_chunks = with_chunks(docs)
    owners = window_owners(chunked, repeated)
    schema = (StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
              .add(chunked.schema["rest"]))
    cleaned = chunked.repartition(n_chunks, "chunk").groupBy("chunk").cogroup(owners.groupBy("chunk")).applyInArrow(_without_repeats, schema)
    return cleaned.select("doc_id", "text", *rest_of(docs, ("n_words", "n_removed")), "n_words", "n_removed")


def passage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words, how many repeat an earlier document, and a digest of the rest."""
    cleaned = drop_repeated_passages(documents(prepare(spark), tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

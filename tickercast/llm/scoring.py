"""Score texts with an n-gram model laid out as a weighted backoff automaton.

States are the contexts that the model knows: nothing, one word or two words. An arc reads a
word and carries its log-probability; where a state has no arc for a word, its failure arc
leads to the shorter context at the cost of a backoff weight. A text is scored in one pass from left to
right that carries the state.

The model has every single word and every run of two or three words seen at least twice, so it grows with
the corpus and is too large for any one task. Its tables stay in Spark: each chunk of documents looks up the
n-grams of its own texts and builds the part of the automaton that these can reach.

Most n-grams of a chunk are its own, so they are many. They travel sorted, as one packed array for each part of the range
of hashes, which takes a few bytes an n-gram instead of a row. There are as many parts as chunks, so neither outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.llm import words as W
from tickercast.llm.chunks import with_chunks
from tickercast.llm.frames import documents, stored
from tickercast.session import fresh_dir, prepare, scratch_dir

LEAST_COUNT = 2
DISCOUNT = 0.75
END = np.uint64(0x5851F42D4C957F2D)
SLICE_BYTES = 2 << 20
RUN = 64

# The arrays packed into a row of n-grams; `first` marks one chunk of all that have the n-gram, and `known` has one bit for each
# n-gram that the chunk asked about.
ARRAYS = {"gram": np.uint64, "n": np.int64, "first": np.bool_, "context": np.uint64, "continued": np.float64, "known": np.uint8}
PACKED = "part int, n_parts int, chunk int, length int, " + ", ".join(f"{name} binary" for name in ARRAYS) + ", new_tokens long, new_words long"
# Instead of the length of n-grams: weights to add up by n-gram.
WEIGHTS = 0
# The same by context of a triple.
CONTEXTS = -1


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of each text, each followed by one end token, as hashes; and where each text starts."""
    words = W.find_words(W.text_bytes(text), lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


@dataclass
class Automaton:
    """States 0 (no context), then one per context of one word, then of two words.

    Arc i reads word number arc_keys[i] % len(words) in state arc_keys[i] // len(words); keys are sorted.
    """

    words: np.ndarray
    word_state: np.ndarray
    arc_keys: np.ndarray
    arc_scores: np.ndarray
    arc_targets: np.ndarray
    failure: np.ndarray
    backoff: np.ndarray

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each word of the automaton, -1 for others."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)

    def read(self, state: np.ndarray, word: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: its log-probability and the next state. `alone` scores it without context."""
        score = np.zeros(len(state))
        target = np.where(word >= 0, self.word_state[word], 0)
        waiting = np.arange(len(state))
        at = state
        while len(waiting):
            end = at == 0
            score[waiting[end]] += alone[waiting[end]]
            waiting, at = waiting[~end], at[~end]
            if not len(waiting):
                break
            key = at * len(self.words) + word[waiting]
            arc = np.minimum(np.searchsorted(self.arc_keys, key), len(self.arc_keys) - 1)
            hit = (self.arc_keys[arc] == key) & (word[waiting] >= 0) if len(self.arc_keys) else np.zeros(len(key), dtype=bool)
            arc = arc[hit]
            score[waiting[hit]] += self.arc_scores[arc]
            score[waiting[~hit]] += self.backoff[at[~hit]]
            target[waiting[hit]] = self.arc_targets[arc]
            waiting, at = waiting[~hit], self.failure[at[~hit]]
        return score, target

    def score(self, tokens: np.ndarray, offsets: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """The log-probability of each text.

        The state after two words follows from these alone. So texts are cut into runs that advance together, one word at a
        time, and a run that continues a text first reads the two words before it.
        """
        numbers, lengths = self.numbers(tokens), np.diff(offsets)
        n_runs = -(-lengths // RUN)
        text = np.repeat(np.arange(len(lengths)), n_runs)
        place = np.arange(len(text)) - (np.cumsum(n_runs) - n_runs)[text]
        starts, ends = offsets[text] + RUN * place, offsets[text + 1]
        gained, state = np.zeros(len(tokens)), np.zeros(len(text), dtype=np.int64)
        for step in range(-2, RUN):
            here = np.flatnonzero(place > 0 if step < 0 else starts + step < ends)
            at = starts[here] + step
            gained[at], state[here] = self.read(state[here], numbers[at], alone[at])
        return np.bincount(np.repeat(np.arange(len(lengths)), lengths), gained, minlength=len(lengths))


@dataclass
class Ngrams:
    """N-grams by sorted hash: how often each was seen, and the discounted count of all kept n-grams that continue it."""

    hashes: np.ndarray
    counts: np.ndarray
    continued: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each n-gram, 0 if it is not in the model, and the weight left for words that do not continue it."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64), np.ones(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        counts = np.where(self.hashes[at] == hashes, self.counts[at], 0)
        return counts, np.where(counts > 0, np.maximum(1 - self.continued[at] / np.maximum(self.counts[at], 1), 1e-9), 1.0)


def _runs(tokens: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run of `length` tokens at each place, and the places whose run lies within one text."""
    inside = W.whole_windows(W.Words(tokens, tokens, tokens, offsets), length)
    return W.window_hashes(tokens, length), np.flatnonzero(inside)


def build_automaton(tokens: np.ndarray, offsets: np.ndarray, ngrams: Ngrams, n_tokens: int, n_words: int) -> Automaton:
    """The part of the automaton that the given texts can reach."""
    words, first, number = np.unique(tokens, return_index=True, return_inverse=True)
    count, left = ngrams.find(_runs(tokens, offsets, 1)[0][first])
    alone = (count + 1) / (n_tokens + n_words + 1)
    word_state = np.where(left < 1, np.cumsum(left < 1), 0)
    ones = np.flatnonzero(left < 1)

    hashes, places = _runs(tokens, offsets, 2)
    pairs, at = np.unique(hashes[places], return_index=True)
    pair_count, pair_left = ngrams.find(pairs)
    kept = pair_count > 0
    pairs, at, pair_count, pair_left = pairs[kept], places[at[kept]], pair_count[kept], pair_left[kept]
    before, last = number[at], number[at + 1]
    pair_score = (pair_count - DISCOUNT) / count[before] + left[before] * alone[last]
    twos = np.flatnonzero(pair_left < 1)
    after_pair = np.where(pair_left < 1, len(ones) + np.cumsum(pair_left < 1), word_state[last])

    triples, places = _runs(tokens, offsets, 3)
    triples, at = np.unique(triples[places], return_index=True)
    triple_count, _ = ngrams.find(triples)
    at, triple_count = places[at[triple_count > 0]], triple_count[triple_count > 0]
    # Both pairs of a kept triple are at least as frequent and therefore kept.
    context, shorter = np.searchsorted(pairs, hashes[at]), np.searchsorted(pairs, hashes[at + 1])
    triple_score = (triple_count - DISCOUNT) / pair_count[context] + pair_left[context] * pair_score[shorter]

    keys = np.concatenate([word_state[before] * len(words) + last, after_pair[context] * len(words) + number[at + 2]])
    order = np.argsort(keys)
    return Automaton(
        words, word_state, keys[order], np.log10(np.concatenate([pair_score, triple_score]))[order],
        np.concatenate([after_pair, after_pair[shorter]])[order],
        np.concatenate([np.zeros(1 + len(ones), dtype=np.int64), word_state[last[twos]]]),
        np.log10(np.concatenate([[1.0], left[ones], pair_left[twos]])))


def _pack(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: neighbours are alike in most, which compresses well.

    Their number comes first.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _n_packed(packed: bytes) -> int:
    return int.from_bytes(packed[:8], "little")


def _unpack(packed: bytes, name: str) -> np.ndarray:
    kind, n = np.dtype(ARRAYS[name]), _n_packed(packed)
    planes = np.frombuffer(pa.decompress(packed[8:], n * kind.itemsize, codec="zstd"), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if name == "gram" else values


def _row(part: int, n_parts: int, chunk: int, length: int, **arrays: np.ndarray) -> dict:
    """One row of n-grams; it also says how many tokens and words it is the first to have."""
    row = {"part": part, "n_parts": n_parts, "chunk": chunk, "length": length}
    packed = dict(arrays)
    if "gram" in arrays:
        # Steps between sorted hashes are smaller than the hashes.
        packed["gram"] = np.diff(arrays["gram"], prepend=np.uint64(0))
    row |= {name: _pack(packed[name].astype(kind, copy=False)) if name in packed else None for name, kind in ARRAYS.items()}
    first = arrays.get("first", np.zeros(0, dtype=bool))
    return row | {"new_tokens": int(arrays["n"][first].sum()) if len(first) else 0, "new_words": int(first.sum())}


def _cuts(grams: np.ndarray, n_parts: int) -> np.ndarray:
    """Where each equal part of the range of hashes begins in sorted n-grams, and where the last one ends."""
    parts = ((grams >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(parts, np.arange(n_parts + 1))


def _rows_by_part(n_parts: int, chunk: int, length: int, **arrays: np.ndarray) -> list[dict]:
    """Sorted n-grams dealt into the parts of the range of hashes."""
    cuts = _cuts(arrays["gram"], n_parts)
    return [_row(part, n_parts, chunk, length, **{name: values[cuts[part]:cuts[part + 1]] for name, values in arrays.items()})
            for part in np.flatnonzero(np.diff(cuts)).tolist()]


def _table(rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, PACKED.split(", "))]))


def _unpacked(rows: pa.Table, name: str) -> np.ndarray:
    """An array of all rows, one after the other."""
    return np.concatenate([np.zeros(0, ARRAYS[name]), *[_unpack(value, name) for value in rows[name].to_pylist() if value is not None]])


def _of_length(rows: pa.Table, length: int) -> pa.Table:
    return rows.filter(pc.equal(rows["length"], length))


def _added(grams: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-grams and the sum of the weights of each."""
    distinct, of = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(of, weights, minlength=len(distinct))


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk in a batch as one compressed value."""
    for batch in batches:
        chunk = batch["chunk"].to_numpy()
        order = np.argsort(chunk, kind="stable")
        chunks, starts = np.unique(chunk[order], return_index=True)
        packed = []
        for rows in np.split(order, starts[1:]) if len(chunks) else []:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.take(pa.array(rows)))
            packed.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"chunk": pa.array(chunks, pa.int32()), "documents": pa.array(packed, pa.binary())})


def _documents_in(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(packed).read_all() for packed in rows["documents"].to_pylist()])


def packed_documents(chunked: DataFrame) -> DataFrame:
    """The documents of `with_chunks` as rows (chunk, documents), which take about half the space when they move."""
    return chunked.mapInArrow(_pack_documents, "chunk int, documents binary")


def _learned(documents: pa.Table) -> np.ndarray:
    return documents["rest"].combine_chunks().field("columns").field("learned").to_numpy(zero_copy_only=False).astype(bool)


def _short_ngrams(packed: pa.Table) -> pa.Table:
    """The distinct words and pairs of a chunk; n counts only texts to learn from."""
    documents = _documents_in(packed)
    text, learned = documents["text"].combine_chunks(), _learned(documents)
    found = {1: [], 2: []}
    for start, stop in W.slices(text, SLICE_BYTES):
        tokens, offsets = _tokens(text[start:stop])
        counts = np.repeat(learned[start:stop], np.diff(offsets))
        for length, parts in found.items():
            hashes, places = _runs(tokens, offsets, length)
            parts.append(_added(hashes[places], counts[places]))
    rows = []
    for length, parts in found.items():
        grams, n = _added(*(np.concatenate(column) for column in zip(*parts)))
        rows += _rows_by_part(documents["n_chunks"][0].as_py(), documents["chunk"][0].as_py(), length, gram=grams, n=n)
    return _table(rows)


def _known_pairs(text: pa.Array, rows: pa.Table, n_parts: int) -> np.ndarray:
    """The sorted pairs of a chunk that are in the model, from the bits that say so."""
    pairs = []
    for start, stop in W.slices(text, SLICE_BYTES):
        hashes, places = _runs(*_tokens(text[start:stop]), 2)
        pairs.append(hashes[places])
    pairs = np.sort(np.concatenate(pairs))
    pairs = np.concatenate([pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]])
    cuts, known = _cuts(pairs, n_parts), np.zeros(len(pairs), dtype=bool)
    for row in rows.select(["part", "known"]).to_pylist():
        here = known[cuts[row["part"]]:cuts[row["part"] + 1]]
        here[:] = np.unpackbits(_unpack(row["known"], "known"), count=len(here))
    return pairs[known]


def _triples(packed: pa.Table, pairs: pa.Table) -> pa.Table:
    """The distinct triples of a chunk whose pairs are both in the model, and what its first pairs add to their first words.

    The context of a triple is the place of its first pair among those of the chunk that are in the model.
    """
    documents = _documents_in(packed)
    text, learned = documents["text"].combine_chunks(), _learned(documents)
    n_parts, chunk = documents["n_chunks"][0].as_py(), documents["chunk"][0].as_py()
    pairs = pairs.sort_by("part")
    known, n, first = _known_pairs(text, pairs, n_parts), _unpacked(pairs, "n"), _unpacked(pairs, "first")
    new, new_n = known[first], n[first]
    triples, starts = [], []
    for start, stop in W.slices(text, SLICE_BYTES):
        tokens, offsets = _tokens(text[start:stop])
        counts = np.repeat(learned[start:stop], np.diff(offsets))
        words, _ = _runs(tokens, offsets, 1)
        hashes, places = _runs(tokens, offsets, 2)
        begins = places[W.is_in(hashes[places], new)]
        grams, at = np.unique(hashes[begins], return_index=True)
        starts.append((grams, words[begins[at]]))
        is_known = np.zeros(len(tokens), dtype=bool)
        is_known[places] = W.is_in(hashes[places], known)
        grams, places = _runs(tokens, offsets, 3)
        places = places[is_known[places] & is_known[places + 1]]
        triples.append((grams[places], hashes[places], counts[places]))
    grams, contexts, counts = (np.concatenate(column) for column in zip(*triples))
    distinct, at, of = np.unique(grams, return_index=True, return_inverse=True)
    contexts = np.searchsorted(known, contexts[at])
    pair, word = (np.concatenate(column) for column in zip(*starts))
    pair, once = np.unique(pair, return_index=True)
    words, weights = _added(word[once], new_n[np.searchsorted(new, pair)] - DISCOUNT)
    return _table(_rows_by_part(n_parts, chunk, 3, gram=distinct, n=np.bincount(of, counts, minlength=len(distinct)), context=contexts)
                  + _rows_by_part(n_parts, chunk, WEIGHTS, gram=words, continued=weights))


def _kept_ngrams(rows: pa.Table) -> pa.Table:
    """The n-grams of the model in one part, with their total n, for each chunk that has them. Triples also give weight to their contexts."""
    out = _of_length(rows, WEIGHTS).to_pylist()
    for length in (1, 2, 3):
        found = _of_length(rows, length)
        grams = _unpacked(found, "gram")
        distinct, at, of = np.unique(grams, return_index=True, return_inverse=True)
        n = np.bincount(of, _unpacked(found, "n"), minlength=len(distinct)).astype(np.int64)[of]
        first = np.zeros(len(grams), dtype=bool)
        first[at] = True
        kept = n >= (1 if length == 1 else LEAST_COUNT)
        contexts = _unpacked(found, "context")
        start = 0
        for row in found.select(["part", "n_parts", "chunk", "gram"]).to_pylist():
            stop = start + _n_packed(row["gram"])
            here = start + np.flatnonzero(kept[start:stop])
            arrays = {"gram": grams[here], "n": n[here]} | (
                {"first": first[here], "known": np.packbits(kept[start:stop])} if length < 3 else {"continued": np.zeros(len(here))})
            start = stop
            if len(here):
                out.append(_row(row["part"], row["n_parts"], row["chunk"], length, **arrays))
            if length == 3:
                new = here[first[here]]
                out.append(_row(row["part"], row["n_parts"], row["chunk"], CONTEXTS, context=contexts[new], continued=n[new] - DISCOUNT))
    return _table(out)


def _pair_weights(pairs: pa.Table, added: pa.Table) -> pa.Table:
    """What the triples counted for a chunk add to their first pairs."""
    if not len(added):
        return _table([])
    grams = _unpacked(pairs.sort_by("part"), "gram")
    weights = np.bincount(_unpacked(added, "context").astype(np.int64), _unpacked(added, "continued"), minlength=len(grams))
    continued = np.flatnonzero(weights)
    return _table(_rows_by_part(added["n_parts"][0].as_py(), added["chunk"][0].as_py(), WEIGHTS, gram=grams[continued], continued=weights[continued]))


def _with_continued(rows: pa.Table) -> pa.Table:
    """The words and pairs of one part with the weight of what continues them."""
    weights = _of_length(rows, WEIGHTS)
    known, total = _added(_unpacked(weights, "gram"), _unpacked(weights, "continued"))
    out = []
    for row in rows.filter(pc.not_equal(rows["length"], WEIGHTS)).to_pylist():
        grams = _unpack(row["gram"], "gram")
        continued = np.zeros(len(grams))
        hit = W.is_in(grams, known)
        continued[hit] = total[np.searchsorted(known, grams[hit])]
        out.append(row | {"continued": _pack(continued)})
    return _table(out)


def ngrams_by_chunk(chunked: DataFrame, store: str) -> tuple[DataFrame, int, int]:
    """For each chunk the n-grams of the model that occur in it, in packed rows; all tokens and distinct words.

    `chunked` has the column `learned`. A triple is frequent only if both of its pairs are, so triples are counted after pairs,
    which spares most of them. `store` is an unused shared folder.
    """
    def kept(found: DataFrame, path: str) -> DataFrame:
        return stored(found.groupBy("part").applyInArrow(_kept_ngrams, PACKED), path)

    packed = packed_documents(chunked)
    with scratch_dir(chunked.sparkSession, "short-ngrams") as scratch:
        short = kept(packed.groupBy("chunk").applyInArrow(_short_ngrams, PACKED), f"{scratch}/short")
        pairs = short.where("length = 2")
        long = kept(packed.groupBy("chunk").cogroup(pairs.select("part", "chunk", "n", "first", "known").groupBy("chunk"))
                    .applyInArrow(_triples, PACKED), f"{store}/long")
        n_tokens, n_words = short.where("length = 1").agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("new_tokens", "new_words")]).first()
        added = long.where(F.col("length") == CONTEXTS).select("n_parts", "chunk", "context", "continued")
        weights = stored(pairs.select("part", "chunk", "gram").groupBy("chunk").cogroup(added.groupBy("chunk"))
                         .applyInArrow(_pair_weights, PACKED), f"{scratch}/weights")
        columns = ["part", "chunk", "length", "gram", "n", "continued"]
        weights = weights.select(columns).unionByName(long.where(F.col("length") == WEIGHTS).select(columns))
        weighed = stored(short.select(columns).unionByName(weights).groupBy("part").applyInArrow(_with_continued, PACKED), f"{store}/weighed")
    found = weighed.unionByName(long.where("length = 3")).select("chunk", "gram", "n", "continued")
    return found, n_tokens, n_words


def ngrams_from(rows: pa.Table) -> Ngrams:
    """The n-grams of one chunk as sorted arrays."""
    hashes = _unpacked(rows, "gram")
    order = np.argsort(hashes)
    return Ngrams(hashes[order], _unpacked(rows, "n")[order], _unpacked(rows, "continued")[order])


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every document under a model of those for which `learn` is true.

    Returns doc_id, n_tokens, n_known (tokens that the model has seen), train_tokens, base_score (add-one
    smoothed single words) and score, both log10 probabilities of the whole text. A null text is scored as an
    empty one: its end alone.
    """
    store = fresh_dir(docs.sparkSession, "language-model")
    chunked, _ = with_chunks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned")))
    found, n_tokens, n_words = ngrams_by_chunk(chunked, store)

    def score(packed: pa.Table, rows: pa.Table) -> pa.Table:
        documents = _documents_in(packed)
        ngrams = ngrams_from(rows)
        text = documents["text"].combine_chunks()
        columns = []
        for start, stop in W.slices(text, SLICE_BYTES):
            tokens, offsets = _tokens(text[start:stop])
            seen, _ = ngrams.find(_runs(tokens, offsets, 1)[0])
            alone = np.log10((seen + 1) / (n_tokens + n_words + 1))
            automaton = build_automaton(tokens, offsets, ngrams, n_tokens, n_words)
            columns.append([np.diff(offsets), W.sums_per_text(seen > 0, offsets), W.sums_per_text(alone, offsets),
                            automaton.score(tokens, offsets, alone)])
        tokens, known, base, full = (np.concatenate(column) for column in zip(*columns)) if columns else [np.zeros(0)] * 4
        return pa.table({"doc_id": documents["doc_id"], "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "train_tokens": np.full(len(tokens), n_tokens, dtype=np.int64), "base_score": base, "score": full})

    return packed_documents(chunked).groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents from a model that never saw the held-out seventh.

    The seventh is chosen by the checksum of doc_id; a document without an id is neither held out nor learned from.
    """
    docs = documents(prepare(spark), tables_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = score_texts(docs, fold != 2)
    return scores.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), *scores.columns[1:])

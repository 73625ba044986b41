"""Removing passages that an earlier document already has, by FM-index.

All passages of :data:`PASSAGE` words are grouped by the smallest hash among
their parts, so equal passages meet in one shard wherever they occur, and a
shard needs only the short stretches of text around parts that occur in
several documents.  Each shard keeps its stretches in a compressed full-text
index, a wavelet tree over the Burrows-Wheeler transform.  Then the stretches
of all documents pass by the index.  Backward search computes their matching
statistics: for each place, how far back the text agrees with any document
that has a smaller id.

A symbol of the index stands for a whole passage, the one that starts at a
word.  A match of n symbols is thus one of n + 12 words, and every match is
long enough to be reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Hasher, cut_runs, part_hashes, slices, window_runs, words
from tidemark.llm.key_filter import build_filter, may_contain, sift
from tidemark.llm.tables import keep, table

PASSAGE = 13
PART = 6
LONGEST = PASSAGE - PART + 1  # passages in a stretch, all of which contain its part
SHARD_BYTES = 1 << 20         # stretches indexed at once within a shard, 8 bytes for each passage
CROWDED = 5000                # stretches around one part from which on its passages are spread by their own hash


class WaveletTree:
    """Counts of any symbol before any position of a sequence, from one level
    of bits, in words of 64, for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels, order = [], symbols
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = ((order >> bit) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % 8 + 8)).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(order) - int(ones.sum())))
            order = np.concatenate([order[~ones], order[ones]])

    def count(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """For each position in ``ends``, how often ``symbol`` occurs before it."""
        places = [np.zeros(len(symbol), np.int64), *ends]
        for bit, packed, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            for i, at in enumerate(places):
                word = at >> 6
                inside = packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                ones = before[word] + np.bitwise_count(inside)
                places[i] = np.where(one, zeros + ones, at - ones)
        return [at - places[0] for at in places[1:]]


class OwnedIndex:
    """FM-index of sequences that have owners.  ``line`` holds the sequences,
    made of symbols from 1 on, with a 0 after each; ``owner`` has a number for each place of it."""

    def __init__(self, line: np.ndarray, owner: np.ndarray):
        rank, n = line.astype(np.int64), len(line)
        step = 1
        while step < LONGEST:                     # order by 2, 4, 8 symbols
            after = np.concatenate([rank[step:], np.zeros(step, np.int64)])[:n]
            _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
            step *= 2
        suffixes = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(line[suffixes - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(line))])
        # Least owner among 1, 2, 4, ... suffixes from each on.
        self.least, width = [owner[suffixes]], 1
        while 2 * width <= n:
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))
            width *= 2
        self.begin = np.cumsum([0, *map(len, self.least)])
        self.least = np.concatenate(self.least)

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least owner in each interval of suffixes; none is empty."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[self.begin[level] + low], self.least[self.begin[level] + high - (1 << level)])

    def matching_statistics(self, line: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each place of ``line``, the most symbols up to and including it,
        at most :data:`LONGEST`, that occur in a sequence with an owner less than ``before`` there."""
        length, at = np.zeros(len(line), np.int64), np.arange(len(line))
        low, high = np.zeros(len(line), np.int64), np.full(len(line), self.smaller[-1])
        for back in range(LONGEST):
            inside = at >= back
            inside[inside] = line[at[inside] - back] > 0
            at, low, high = at[inside], low[inside], high[inside]
            symbol = line[at - back]
            low, high = (self.smaller[symbol] + n for n in self.tree.count(symbol, low, high))
            found = high > low
            found[found] = self.least_owner(low[found], high[found]) < before[at[found]]
            at, low, high = at[found], low[found], high[found]
            length[at] = back + 1
        return length


def _stretches(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """``key`` of every run of passages that share their smallest part; with
    a filter of keys, only those that pass, with their document, the number of their first word and a hash of each passage."""
    shared = docs.sparkSession.sparkContext.broadcast(only) if only is not None else None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                found = words(data, offsets)
                if len(found.start) < PASSAGE:
                    continue
                hashes = Hasher(data)(found.start, found.end)
                stop = np.searchsorted(found.text, np.arange(len(offsets) - 1), side="right")
                runs = cut_runs(window_runs(part_hashes(hashes, PART), stop[found.text], PASSAGE, PART), LONGEST)
                if shared:
                    runs = type(runs)(*(x[may_contain(shared.value, runs.key)] for x in runs))
                columns = [pa.array(runs.key.view(np.int64))]
                if shared:
                    passages = part_hashes(hashes, PASSAGE).tobytes()
                    word = runs.start - np.concatenate([[0], stop])[found.text[runs.start]]
                    columns += [batch.column(0).take(pa.array(first + found.text[runs.start])), pa.array(word), pa.array(
                        [passages[8 * a:8 * b] for a, b in zip(runs.start.tolist(), runs.stop.tolist())], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id", "word", "content"][:len(columns)])

    return docs.select("id", "text").mapInArrow(find, "key long" + (", id long, word long, content binary" if shared else ""))


def earlier_matches(content: list[bytes], first_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest matches of stretches with those of smaller ids: number of the
    stretch, first passage and number of passages.  Matches within longer ones are left out."""
    count = np.array([len(c) // 8 for c in content])
    of = np.repeat(np.arange(len(count)), count + 1)
    begin = np.cumsum(count + 1) - (count + 1)
    inside = np.ones(len(of), bool)
    inside[begin + count] = False
    line = np.zeros(len(of), np.int64)
    line[inside] = np.unique(np.frombuffer(b"".join(content), np.uint64), return_inverse=True)[1] + 1
    length = OwnedIndex(line, first_id[of]).matching_statistics(line, first_id[of])
    last = np.flatnonzero((length > 0) & (np.append(length[1:], 0) <= length))
    return of[last], last - length[last] + 1 - begin[of[last]], length[last]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stretch its matches with earlier documents: first passage,
    number of passages, and an id from which on documents have the match
    behind them.  Stretches come sorted by key, and those of one key are indexed together."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        content, first_id = table["content"].to_pylist(), table["first_id"].to_numpy()
        row, start, size = earlier_matches(content, first_id)
        # What several documents have is repeated as a whole in all but the first.
        whole = np.flatnonzero(first_id < table["last_id"].to_numpy())
        rows = pa.array(np.concatenate([row, whole]))
        return pa.RecordBatch.from_arrays(
            [table["key"].combine_chunks().take(rows), table["digest"].combine_chunks().take(rows),
             pa.array(np.concatenate([start, np.zeros(len(whole), np.int64)])),
             pa.array(np.concatenate([size, np.array([len(content[i]) // 8 for i in whole], np.int64)])),
             pa.array(np.concatenate([first_id[row], first_id[whole] + 1]))], ["key", "digest", "from", "passages", "since"])

    kept: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        kept.append(batch)
        held += batch["content"].nbytes
        if held >= SHARD_BYTES:
            table = pa.Table.from_batches(kept)
            last = np.flatnonzero(np.diff(table["key"].to_numpy()))
            if len(last):                        # the last key may go on in the next batch
                yield answer(table.slice(0, last[-1] + 1))
                kept = table.slice(last[-1] + 1).to_batches()
                held = sum(b["content"].nbytes for b in kept)
    if kept:
        yield answer(pa.Table.from_batches(kept))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``start`` and ``stop``: stretches of words, counted from 0, that
    agree with a document of smaller id over :data:`PASSAGE` words or more.
    They may overlap; a match of over 20 words comes as several.  Rows without id take no part."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    shared = keep(_stretches(docs).groupBy("key").count().where("count > 1"), "keys")
    places = keep(_stretches(docs, build_filter(shared, "key")), "stretches")
    # Different stretches are counted only for keys that are frequent at all.
    frequent = keep(shared.where(F.col("count") > CROWDED).select("key"), "frequent")
    different = places.join(frequent, "key").select("key", F.xxhash64("content").alias("digest")).distinct()
    crowded = keep(different.groupBy("key").count().where(F.col("count") > CROWDED)
                   .select("key", F.lit(True).alias("crowded")), "crowded")
    # Passages of a crowded key go where their own hash sends them, each as a stretch of its own.
    cut = F.explode(F.when(F.col("crowded"), F.sequence(F.lit(0), (F.length("content") / 8).cast("int") - 1)).otherwise(F.array(F.lit(0))))
    places = places.join(crowded, "key", "left").withColumn("at", cut)
    places = places.select("id", (F.col("word") + F.col("at")).alias("word"), "key", "crowded",
                           F.when(F.col("crowded"), F.expr("substring(content, 8 * at + 1, 8)")).otherwise(F.col("content")).alias("content"))
    places = places.withColumn("key", F.when(F.col("crowded"), F.xxhash64("key", "content")).otherwise(F.col("key")))
    stretches = places.groupBy("key", "content").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    stretches = stretches.withColumn("digest", F.xxhash64("content"))
    found = stretches.repartition("key").sortWithinPartitions("key").mapInArrow(
        _search, "key long, digest long, from long, passages long, since long")
    places = places.select("id", "word", "key", F.xxhash64("content").alias("digest"))
    hits = places.join(found, ["key", "digest"]).where("id >= since")
    start = F.col("word") + F.col("from")
    return hits.select("id", start.alias("start"), (start + F.col("passages") + PASSAGE - 1).alias("stop"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces.  Null texts have no words; rows without id keep all of theirs."""
    kind = docs.schema[id_col].dataType.simpleString()
    spans = repeated_passages(docs, id_col, text_col).groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    # Kept first: texts move only once the work on stretches is over, and only those that may lose words.
    spans = keep(spans.select("id", "spans.start", "spans.stop"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                count = len(offsets) - 1
                found = words(data, offsets)
                n = len(found.start)
                begin = np.searchsorted(found.text, np.arange(count))
                edge = np.zeros(n + 1, np.int64)
                for column, sign in ((2, 1), (3, -1)):
                    part = batch.column(column).slice(first, count)
                    at = part.flatten().to_numpy() + np.repeat(begin, part.value_lengths().fill_null(0).to_numpy())
                    np.add.at(edge, at, sign)
                left = np.cumsum(edge[:-1]) == 0
                # Kept bytes: the words, and one byte between each two, which becomes a space.
                start, stop, text = found.start[left], found.end[left], found.text[left]
                gap = np.concatenate([text[1:] == text[:-1], [False]]) if len(text) else np.zeros(0, bool)
                mark = np.zeros(len(data) + 1, np.int8)
                mark[start] += 1
                np.add.at(mark, stop, -1)
                inside = np.cumsum(mark[:-1], dtype=np.int8) > 0
                inside[stop[gap]] = True
                out = data.copy()
                out[stop[gap]] = 32
                ends = np.concatenate([[0], np.cumsum(inside)])[offsets]
                kept = pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(ends.astype(np.int64)),
                                                                        pa.py_buffer(out[inside])]).cast(pa.string())
                total = np.bincount(found.text, minlength=count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(total),
                     pa.array(total - np.bincount(text, minlength=count)), kept], [id_col, "n_words", "n_removed", "kept"])

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    whole, others = sift(texts, "id", spans)
    none = F.lit(None).cast("array<bigint>")
    texts = whole.withColumns({"start": none, "stop": none}).unionByName(others.join(spans, "id", "left"))
    return texts.select(id_col, "text", "start", "stop").mapInArrow(
        cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")


def strip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents of a folder what earlier ones already say."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

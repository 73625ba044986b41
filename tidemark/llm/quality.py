"""Quality of texts, learned from labels.

Words are known by the company they keep.  Every word has a random index
vector with a few entries of 1 or -1, which follow from its hash, and a context
vector: the sum of the index vectors of its neighbours in the whole
corpus.  A text is the mean of its words' vectors.  A network with two layers learns
from labelled texts what tells good from bad ones, and a temperature
set on texts it hasn't learned from turns its scores into probabilities.

Words are letters in a row, with their case, or other signs in a row.  They
share a fixed number of vectors by their hash, so the size of the table
doesn't depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import NOT_BLANK, Hasher, byte_class, mixed, pieces, words
from tidemark.llm.tables import keep, table

VECTORS = 1 << 14           # context vectors; words whose hashes agree share one
DIMENSIONS = 32
ENTRIES = 2                 # of an index vector that aren't 0
REACH = 2                   # neighbours on each side
SAMPLE_TEXTS = 20_000       # labelled texts to learn from, at most
HIDDEN = 24
ROUNDS = 600
GOOD_FROM = 0.3             # a text from this probability on counts as good

LETTERS = byte_class((65, 90), (97, 122), (128, 255))
SIGNS = NOT_BLANK & ~LETTERS


class Network(NamedTuple):
    """Two layers over standardised text vectors; scores are divided by the temperature."""
    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and the number of the text it lies in."""
    letters, signs = words(data, offsets, LETTERS), words(data, offsets, SIGNS)
    start = np.concatenate([letters.start, signs.start])
    order = np.argsort(start, kind="stable")
    hashes = Hasher(data)(start[order], np.concatenate([letters.end, signs.end])[order])
    return hashes, np.concatenate([letters.text, signs.text])[order]


def index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The dimension and the sign of each entry of the words' index vectors."""
    for i in range(ENTRIES):
        h = mixed(hashes + np.uint64(i + 1))
        yield (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(63), 1, -1)


def context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors from all texts, each of length 1 (0 for unused ones).

    A task adds up its texts in a table of fixed size; Spark adds up the tables.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(VECTORS * DIMENSIONS, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                hashes, text = tokens(data, offsets)
                row = (hashes % np.uint64(VECTORS)).astype(np.int64) * DIMENSIONS
                for dimension, sign in index_entries(hashes):
                    for step in range(1, REACH + 1):
                        near = text[step:] == text[:-step]
                        np.add.at(sums, (row[step:] + dimension[:-step])[near], sign[:-step][near])
                        np.add.at(sums, (row[:-step] + dimension[step:])[near], sign[step:][near])
        sums = sums.reshape(VECTORS, DIMENSIONS)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in sums[used].T]], ["vector", *names])

    parts = docs.select(text_col).mapInArrow(add_up, "vector long, " + ", ".join(f"{n} long" for n in names))
    rows = parts.groupBy("vector").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((VECTORS, DIMENSIONS))
    vectors[rows["vector"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def text_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text the means of its words' context and index vectors, the
    share of words that repeat the one before, and the logarithm of its length."""
    sums, count, again = np.zeros((len(texts), 2 * DIMENSIONS)), np.zeros(len(texts)), np.zeros(len(texts))
    for first, data, offsets in pieces(texts):
        hashes, text = tokens(data, offsets)
        n = len(offsets) - 1
        if not len(hashes):
            continue
        kinds, same = np.unique(hashes, return_inverse=True)       # a word's vector is looked up once
        values = np.zeros((len(kinds), 2 * DIMENSIONS), np.float32)
        values[:, :DIMENSIONS] = vectors[(kinds % np.uint64(VECTORS)).astype(np.int64)]
        for dimension, sign in index_entries(kinds):
            values[np.arange(len(kinds)), DIMENSIONS + dimension] += sign
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        for low in range(0, len(begin), 256):                     # some texts at a time
            edges = begin[low:low + 257]
            stop = edges[256] if len(edges) > 256 else len(text)
            sums[first + text[edges[:256]]] += np.add.reduceat(values[same[edges[0]:stop]], edges[:256] - edges[0], dtype=np.float64)
        count[first:first + n] += np.bincount(text, minlength=n)
        again[first:first + n] += np.bincount(text[1:][(same[1:] == same[:-1]) & (text[1:] == text[:-1])], minlength=n)
    return np.column_stack([np.column_stack([sums, again]) / np.maximum(count, 1)[:, None], np.log1p(count)])


def scores(x: np.ndarray, net: Network) -> np.ndarray:
    """Probability that a text is good."""
    hidden = np.tanh((x - net.mean) / net.spread @ net.first + net.first_bias)
    return 1 / (1 + np.exp(-np.clip((hidden @ net.second + net.second_bias) / net.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 7) -> Network:
    """Learn from text vectors and labels (0 to 1).  A fifth of them sets the
    temperature and when to stop."""
    rng = np.random.default_rng(seed)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    z = (x - mean) / spread
    aside = rng.random(len(y)) < 0.2
    if not 0 < aside.sum() < len(y):
        aside = np.zeros(len(y), bool)
    check = aside if aside.any() else ~aside
    w = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    speed, size = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    tried = np.geomspace(0.3, 10, 40)
    best = (np.inf, 1.0, w)
    for step in range(1, ROUNDS + 1):
        pick = np.flatnonzero(~aside)
        if len(pick) > 1024:
            pick = rng.choice(pick, 1024, replace=False)
        hidden = np.tanh(z[pick] @ w[0] + w[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30))) - y[pick]) / len(pick)
        back = error[:, None] * w[2] * (1 - hidden * hidden)
        slopes = [z[pick].T @ back + 1e-4 * w[0], back.sum(0), hidden.T @ error + 1e-4 * w[2], error.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            speed[i] = 0.9 * speed[i] + 0.1 * g
            size[i] = 0.999 * size[i] + 0.001 * g * g
            w[i] = w[i] - 0.01 * (speed[i] / (1 - 0.9 ** step)) / (np.sqrt(size[i] / (1 - 0.999 ** step)) + 1e-8)
        if step % 20 == 0:
            score = np.clip((np.tanh(z[check] @ w[0] + w[1]) @ w[2] + w[3])[:, None] / tried, -30, 30)
            loss = (np.logaddexp(0, score) - y[check, None] * score).mean(0)
            if loss.min() < best[0]:
                best = (loss.min(), float(tried[loss.argmin()]), w.copy())
    _, temperature, (first, first_bias, second, second_bias) = best
    return Network(mean, spread, first, first_bias, second, float(second_bias[0]), temperature)


def held_out(id_col: str) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Network | None:
    """Fit on the labelled documents that aren't held out: at most
    :data:`SAMPLE_TEXTS`, drawn by a hash of the id.  Several labels of a
    document count as their mean.  Without labels there is no network."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    drawn = known.groupBy(id_col).agg(F.avg(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_TEXTS)
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_vectors(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x), pa.list_(pa.float64())), batch.column(2)], ["id", "x", "label"])

    # The drawn labels are few enough for every executor.
    texts = docs.select(id_col, text_col).join(F.broadcast(keep(drawn, "drawn-labels")), id_col)
    rows = texts.mapInArrow(pool, f"id {kind}, x array<double>, label double").dropDuplicates(["id"]).toArrow().sort_by("id")
    if not rows.num_rows:
        return None
    return fit(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy())


def rate(docs: DataFrame, vectors: np.ndarray, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that the text is good, for
    every row.  A null text is rated like an empty one; without a network all get 0.5."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((vectors, net and tuple(net)))   # executors may lack this class

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, net = shared.value
        for batch in batches:
            p = scores(text_vectors(batch.column(1), vectors), Network(*net)) if net else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate all documents of a folder by what its labels call good."""
    docs = table(spark, folder, "documents")
    vectors = context_vectors(docs)
    rated = rate(docs, vectors, learn(docs, table(spark, folder, "labels"), vectors))
    return rated.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

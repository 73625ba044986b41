"""Language of every word and text, by a linear-chain conditional random field.

A word's affixes, letter sequences and the word itself speak for each
language; learned transitions say how likely the language is to change from
one word to the next.  The forward-backward algorithm weighs both into a
probability of each language for each word, so that a short quotation in
another language is recognised as such and an ambiguous word follows its neighbours.
A text's language is the one with the largest share, by letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import Hasher, Words, byte_class, mixed, pieces, words
from tidemark.llm.tables import keep, table

SAMPLE_TEXTS = 500           # labelled texts to learn from, for each language
STRETCHES, STRETCH_CHARS = 8, 500    # taken from all over each of them; shorter texts are taken whole
FEATURE_BITS = 17
CHAIN = 48                   # words of a training sequence
CHAINS = 3000
SWITCH = (2, 24)             # words of one language in a row, in training sequences
ROUNDS = 40
BLOCK, MARGIN = 512, 32      # words labelled at once, and neighbours on each side that still influence them
UNKNOWN = "und"

LETTERS = byte_class((65, 90), (97, 122), (128, 255))
ASCII_LETTERS = byte_class((65, 90), (97, 122))
LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_class((65, 90)).astype(np.uint8)


class Model(NamedTuple):
    """Weights of hashed features and of transitions for each language."""
    languages: tuple[str, ...]
    features: np.ndarray
    transitions: np.ndarray


def any_language() -> Model:
    """A model that takes all words for one language, so that only texts without letters have none."""
    return Model(("any",), np.zeros((1 << FEATURE_BITS, 1), np.float32), np.zeros((1, 1)))


def word_features(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word's number and one of its features: the word itself,
    affixes and all sequences of two and three bytes, those at the edges marked as such."""
    size = found.end - found.start
    padded = size + 2
    first = np.cumsum(padded) - padded
    number = np.repeat(np.arange(len(size)), padded)
    at = np.arange(len(number)) - first[number]
    inner = (at > 0) & (at <= size[number])
    text = np.zeros(len(number) + 3, np.uint64)
    text[:-3][inner] = data[found.start[number[inner]] + at[inner] - 1]
    owners, features = [np.arange(len(size))], [Hasher(data)(found.start, found.end)]
    code = text[:-3].copy()
    for n in (2, 3):
        code = code * np.uint64(257) + text[n - 1:len(text) - 4 + n]
        whole = at + n <= padded[number]
        owners.append(number[whole])
        features.append(mixed(code[whole] * np.uint64(8) + np.uint64(n)))
    return np.concatenate(owners), (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _sums(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, i], count) for i in range(values.shape[1])], 1)


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the states of many chains at once.

    ``evidence``: step, chain, state, all positive; ``change``: factors of
    passing from one state to another.  Returns the probability of each state
    at each step, and the forward and backward messages.
    """
    steps = len(evidence)
    ahead, back = np.empty_like(evidence), np.ones_like(evidence)
    ahead[0] = evidence[0] / evidence[0].sum(1, keepdims=True)
    for t in range(1, steps):
        ahead[t] = (ahead[t - 1] @ change) * evidence[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        message = (evidence[t + 1] * back[t + 1]) @ change.T
        message /= message.sum(1, keepdims=True)
        back[t] = np.where((t + 1 < lengths)[:, None], message, 1.0)
    belief = ahead * back
    return belief / belief.sum(2, keepdims=True), ahead, back


def fit(texts: list[str], labels: list[str], seed: int = 5) -> Model | None:
    """Learn from labelled texts.  Training sequences switch between
    languages at random, as no text says where it does."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    data = LOWER[np.frombuffer("".join(texts).encode(), np.uint8)]
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])]).astype(np.int64)
    found = words(data, offsets, LETTERS)
    if not len(found.start):
        return None
    _, first, same = np.unique(Hasher(data)(found.start, found.end), return_index=True, return_inverse=True)
    state = np.searchsorted(languages, np.array(labels))[found.text]
    of_language = [np.flatnonzero(state == i) for i in range(len(languages))]
    present = [i for i, x in enumerate(of_language) if len(x)]
    token, truth = np.empty((CHAIN, CHAINS), np.int64), np.empty((CHAIN, CHAINS), np.int64)
    for c in range(CHAINS):
        t = 0
        while t < CHAIN:
            i = present[rng.integers(len(present))]
            n = min(int(rng.integers(*SWITCH)), CHAIN - t, len(of_language[i]))
            at = rng.integers(len(of_language[i]) - n + 1)
            token[t:t + n, c], truth[t:t + n, c] = same[of_language[i][at:at + n]], i
            t += n
    used, token = np.unique(token, return_inverse=True)      # only words of the sequences need weights
    first, token = first[used], token.reshape(truth.shape)
    owner, feature = word_features(data, Words(found.start[first], found.end[first], found.text[first]))
    k, lengths = len(languages), np.full(CHAINS, CHAIN)
    one = np.eye(k)[truth]
    pairs = np.einsum("tci,tcj->ij", one[:-1], one[1:])
    weights = [np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k))]
    slopes = [np.zeros_like(w) for w in weights]
    for step in range(ROUNDS):
        score = _sums(owner, weights[0][feature], len(first))
        evidence = np.exp(np.clip(score - score.max(1, keepdims=True), -50, 0))[token]
        change = np.exp(weights[1])
        belief, ahead, back = forward_backward(evidence, lengths, change)
        joint = ahead[:-1, :, :, None] * change * (evidence[1:] * back[1:])[:, :, None, :]
        expected = (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1))
        by_word = _sums(token.ravel(), (one - belief).reshape(-1, k), len(first))
        up = [_sums(feature, by_word[owner], 1 << FEATURE_BITS) - 0.01 * weights[0], pairs - expected - 0.01 * weights[1]]
        for w, s, g in zip(weights, slopes, up):      # steps shrink where slopes have been large
            s += g * g
            w += 0.3 * g / np.sqrt(s + 1e-6)
    return Model(languages, weights[0].astype(np.float32), weights[1])


def spread_sample(text: Column) -> Column:
    """Stretches at equal distances over the whole text, without the words cut at their ends."""
    room = F.length(text) - STRETCH_CHARS
    parts = [text.substr((F.floor(room * i / (STRETCHES - 1)) + 1).cast("int"), F.lit(STRETCH_CHARS)) for i in range(STRETCHES)]
    whole = [F.regexp_replace(p, r"^\S+\s|\s\S+$", " ") for p in parts]
    return F.when(F.length(text) > STRETCHES * STRETCH_CHARS, F.concat_ws(" ", *whole)).otherwise(text)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[list[str], list[str]]:
    """About :data:`SAMPLE_TEXTS` texts of each language, picked by a hash of the id."""
    usable = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = usable.where(draw < F.element_at(share, F.col(label_col))).select(
        id_col, spread_sample(F.col(text_col)), F.col(label_col).cast("string"))
    rows = sorted(rows.collect(), key=lambda r: (r[0] is None, r[0], r[1]))
    return [r[1] for r in rows], [r[2] for r in rows]


def word_probabilities(data: np.ndarray, found: Words, model: Model) -> np.ndarray:
    """Probability of each language for each word.

    Long texts are labelled in blocks; words further away than
    :data:`MARGIN` have no influence that a float could show.
    """
    n, k = len(found.start), len(model.languages)
    lowered = LOWER[data]
    _, first, same = np.unique(Hasher(lowered)(found.start, found.end), return_index=True, return_inverse=True)
    owner, feature = word_features(lowered, Words(found.start[first], found.end[first], found.text[first]))
    score = _sums(owner, model.features[feature], len(first))
    evidence = np.exp(np.clip(score - score.max(1, keepdims=True), -50, 0)).astype(np.float32)
    begin = np.flatnonzero(np.diff(found.text, prepend=-1))
    length = np.diff(begin, append=n)
    blocks = -(-length // BLOCK)
    text = np.repeat(np.arange(len(begin)), blocks)
    core = begin[text] + BLOCK * (np.arange(len(text)) - (np.cumsum(blocks) - blocks)[text])
    stop = begin[text] + length[text]
    low, high = np.maximum(core - MARGIN, begin[text]), np.minimum(core + BLOCK + MARGIN, stop)
    out = np.empty((n, k), np.float32)
    order = np.argsort(high - low, kind="stable")
    for part in np.array_split(order, -(-len(order) // 64)):    # blocks of like length together
        lengths = (high - low)[part]
        steps = np.arange(lengths.max())[:, None]
        at = np.minimum(low[part] + steps, high[part] - 1)
        belief, _, _ = forward_backward(evidence[same[at]], lengths, np.exp(model.transitions).astype(np.float32))
        own = (low[part] + steps >= core[part]) & (low[part] + steps < np.minimum(core[part] + BLOCK, stop[part]))
        out[at[own]] = belief[own]
    return out


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (the language's share of the text,
    0 to 1) and ``switches`` (how often the language of words changes).

    Texts that are null or have no letters, and all texts if there was
    nothing to learn from, get ``und`` and 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))   # executors may lack this class

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and Model(*shared.value)
        for batch in batches:
            count = batch.num_rows
            shares, total = np.zeros((count, len(model.languages) if model else 1)), np.zeros(count)
            plain, switches, last = np.zeros(count, bool), np.zeros(count, np.int32), (-1, -1)
            for first, data, offsets in pieces(batch.column(1)):
                found, n = words(data, offsets, LETTERS), len(offsets) - 1
                if not model or not len(found.start):
                    continue
                belief = word_probabilities(data, found, model)
                part = _sums(found.text, belief * (found.end - found.start)[:, None], n)
                lettered = np.bincount(found.text, np.add.reduceat(ASCII_LETTERS[data], found.start), n) > 0
                for i in np.flatnonzero((part.sum(1) > 0) & ~lettered):   # other bytes may be signs rather than letters
                    lettered[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                shares[first:first + n] += part
                total[first:first + n] += part.sum(1)
                plain[first:first + n] |= lettered
                best, text = belief.argmax(1), first + found.text
                changed = (best[1:] != best[:-1]) & (text[1:] == text[:-1])
                switches[first:first + n] += np.bincount(found.text[1:][changed], minlength=n).astype(np.int32)
                switches[text[0]] += last[0] == text[0] and last[1] != best[0]      # a long text comes in several parts
                last = (text[-1], best[-1])
            language, score = np.full(count, UNKNOWN, object), np.zeros(count)
            if model:
                language[plain] = np.array(model.languages, object)[shares[plain].argmax(1)]
                score[plain] = np.minimum(shares[plain].max(1) / total[plain], 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score), pa.array(switches)],
                                             [id_col, "lang_pred", "score", "switches"])

    return docs.select(id_col, text_col).mapInArrow(label, f"`{id_col}` {kind}, lang_pred string, score double, switches int")


def held_out(id_col: str) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> Model | None:
    """Fit on a sample of the labelled documents that aren't held out."""
    return fit(*labelled_sample(docs.where(~held_out(id_col)), id_col, text_col, label_col))


def with_clear_language(docs: DataFrame, least_score: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """The documents in which one language has at least ``least_score`` of
    the text.  Rows without id stay.

    By default texts without letters go, and those so mixed that no language
    makes up half of them.  If there are no
    labels to learn from, all documents with letters stay.
    """
    found = identify(docs.where(F.col(id_col).isNotNull()), learn(docs, id_col) or any_language(), id_col)
    unclear = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select(id_col)
    # Kept first: Spark then knows that few documents go, and needn't move the texts.
    return docs.join(keep(unclear, "unclear"), id_col, "left_anti").select(docs.columns)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents of a folder."""
    docs = table(spark, folder, "documents")
    return identify(docs, learn(docs)).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "switches")

"""Spelling variants, manifests, quality and the corpus steps on rows with odd ids, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import arrays, language_id, manifest, mixing, quality, sharding, simhash_dedup, spelling
from tidemark.sources.scratch import new_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("blocks", [1, 9])
def test_spelling_variants(spark, blocks):
    rng = random.Random(2)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 8))) for _ in range(40)] + ["aaaa", "aaaaa", "b" * 3000]
    words = {s: rng.randint(1, 90) for s in stems}
    words |= {s[:i] + c + s[i + 1:]: rng.randint(1, 9) for s in stems[:20] for i in (0, len(s) - 1) for c in "bc"}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string"), least_length=3, least_count=2).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    n = {w: c for w, c in words.items() if len(w) >= 3 and c >= 2}
    assert set(found) == set(n)
    form = {}
    for w in n:
        near = [v for v in n if one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
        assert (found[w]["n"], found[w]["n_near"], found[w]["form"], found[w]["form_n"]) == (n[w], len(near), form[w], n.get(form[w]))
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert found[w]["root"] == root


def test_letter_runs(spark):
    texts = spark.createDataFrame([("It's ÉCOLE, école2go\nß–x",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()] == [["it", "s", "École", "école", "go", "ß", "x"], [], []]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests, arity):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + arity])) for i in range(0, len(found[-1]), arity)])
    return found


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_manifest(spark, arity):
    rng = random.Random(5)
    rows = [(i, f"text {i} é" if i % 7 else None, "en", rng.choice(["a", "a", "b", "", None]), i) for i in range(60)]
    rows += [rows[3]] * 3 + [(None, "x", None, "a", None), (None, "", None, "a", None), (99, "", "de", "single", 0), (3, "other", None, "a", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("root", F.lit("clash")).repartition(5)
    found = manifest.manifest(docs, arity=arity)
    checked = found.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("folded"),
                           manifest.folded(F.lit("0" * 64), F.col("path")).alias("forged")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, text, lang, source, n in rows:
        trees.setdefault(source, []).append((i, sha("".join(map(field, (i, source, lang, n, text))))))
    tops = {s: levels([leaf for _, leaf in sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))], arity)[-1][0] for s, t in trees.items()}
    root = levels([tops[s] for s in sorted(tops, key=lambda s: (s is not None, s or ""))], arity)[-1][0]
    assert Counter((r["doc_id"], r["leaf"], r["subroot"]) for r in checked) == Counter((i, leaf, tops[s]) for s, t in trees.items() for i, leaf in t)
    assert {r["root"] for r in checked} == {r["folded"] for r in checked} == {root}
    assert root not in {r["forged"] for r in checked}


def test_quality_is_learned(spark):
    rng = random.Random(8)
    good = lambda: " ".join(rng.choice(["the", "of", "house", "tree", "was", "green", "and"]) for _ in range(rng.randint(5, 60)))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x"), (None, "the house", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(3, 0), (5, None), (None, 1), (5000, 1)], "doc_id long, quality int")
    vectors = quality.context_vectors(docs)
    found = {r[0]: r[1] for r in quality.rate(docs, vectors, quality.learn(docs, labels, vectors)).collect()}
    assert len(found) == 903 and all(0 <= p <= 1 for p in found.values()) and found[1000] == found[1001]
    tested = {r[0] for r in docs.where(quality.held_out("doc_id")).select("doc_id").collect()} & set(range(900))
    assert np.mean([(found[i] >= 0.5) == (i % 3 > 0) for i in tested]) > 0.97
    assert {r[1] for r in quality.rate(docs, vectors, quality.learn(docs, labels.limit(0), vectors)).collect()} == {0.5}


def test_pieces_hold_all_bytes():
    texts = ["", "ab cd " * 50, None, "é" * 300, "end"]
    joined = [b""] * 5
    for first, data, offsets in arrays.pieces(pa.array(texts), 64):
        assert len(data) <= 64 + 1 or len(offsets) > 2
        for i in range(len(offsets) - 1):
            part = data[offsets[i]:offsets[i + 1]].tobytes()
            part.decode()
            joined[first + i] += part
    assert joined == [(t or "").encode() for t in texts]


def test_long_texts_are_labelled_in_parts(spark, monkeypatch):
    rng = random.Random(4)
    make = lambda parts, n: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(n))
    docs = spark.createDataFrame([(i, make(["ka", "to"] if i % 2 else ["pfl", "ung"], 80), "aa" if i % 2 else "bb") for i in range(100)],
                                 "doc_id long, text string, lang string")
    long = spark.createDataFrame([(1, make(["ka", "to"], 9000) + " " + make(["pfl", "ung"], 300_000))], "doc_id long, text string")
    found = language_id.identify(long, language_id.learn(docs)).first()
    assert (found["lang_pred"], found["switches"]) == ("bb", 1) and found["score"] > 0.95


def test_near_copies_under_one_id(spark):
    rng = random.Random(1)
    text = lambda: " ".join(str(rng.randint(0, 10**6)) for _ in range(60))
    a, b, c = text(), text(), text()
    rows = [(1, a, 1), (2, a, 2), (2, b, 3), (2, b, 4), (3, c, 5), (None, a, 6), (None, a, 7)]
    kept = simhash_dedup.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a)], key=str)


def test_mixing_rows_with_repeated_ids(spark):
    rng = random.Random(6)
    rows = [(rng.randint(0, 150), "w " * rng.randint(1, 9), rng.choice(["a", "b"]), 5) for _ in range(600)] + [(None, "w", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    asked = 1.5 * sum(t.count("w") for i, t, _, _ in rows if i is not None)
    assert abs(sum(r["text"].count("w") for r in mixed.where("doc_id is not null").collect()) - asked) <= 18
    assert mixed.where("doc_id is null").count() == 1


def test_draws_from_more_than_a_billion_rows():
    rng = np.random.default_rng(3)
    good, bad, n = 3 * 10**11, 7 * 10**11, 10**8
    drawn = np.array([sharding.drawn_good(rng, good, bad, n) for _ in range(400)])
    spread = (n * 0.3 * 0.7 * (1 - n / (good + bad))) ** 0.5
    assert abs(drawn.mean() - 0.3 * n) < 5 * spread / 20 and 0.85 < drawn.std() / spread < 1.15
    counts = sharding.draw_counts(np.full(4, 10**10), np.array([10**10, 2 * 10**10, 10**10]), 1)
    assert counts.sum(0).tolist() == [10**10, 2 * 10**10, 10**10] and set(counts.sum(1)) == {10**10}


def test_pipeline(spark):
    rng = random.Random(9)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(70))
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["pfl", "ung", "sch"]}
    texts = [(make(kinds[lang]), lang) for _ in range(60) for lang in kinds]
    question = make(kinds["aa"])
    rows = [(i, t, lang, "src" + str(i % 2), len(t)) for i, (t, lang) in enumerate(texts)]
    rows += [(500, texts[0][0], "aa", "src0", 1), (501, "12 34", None, None, 5), (502, question, "aa", "src1", 1), (503, None, None, "src1", None)]
    folder = new_dir(spark, "corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    taken = {r["doc_id"] for r in found.collect()}
    assert taken <= set(range(120)) and len(taken) > 80
    sizes = [r[1] for r in found.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1

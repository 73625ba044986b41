"""Text operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, fingerprints, language_id, mixing, sharding, simhash_dedup, substring_index,
                          url_filter, warc)
from tidemark.llm.components import connected_components
from tidemark.sources.scratch import new_dir

SCHEMA = "doc_id long, text string, lang string, source string, key string, id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghik") for _ in range(rng.randint(2, 7))) for _ in range(n))


def sample():
    """Plain texts, copies, edited copies, a shared passage, and odd ones: null, blank, one word, one letter repeated."""
    rng = random.Random(3)
    shared = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(5, 150)) for _ in range(20)]
    texts += texts[:4] + [t.replace(" a", " é", 1) for t in texts[4:8]]
    texts += [sentence(rng, 9) + " " + shared + "\n" + sentence(rng, 9) for _ in range(5)]
    texts += [None, "", " \t\n", "word", "z" * 900, "ab" * 300, "one two " * 80, sentence(rng, 30_000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], "clash", 7) for i, t in sample()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeated_passages(docs, monkeypatch, crowded):
    monkeypatch.setattr(substring_index, "CROWDED", crowded)
    first, expected = {}, {}
    for i, t in sample():
        words = WORD.findall(t or "")
        runs = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, r in enumerate(runs) if first.setdefault(r, i) < i for j in range(13)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in substring_index.without_repeated_passages(docs).collect()} == expected


def test_texts_without_repeated_passages_are_not_joined(docs):
    plan = substring_index.without_repeated_passages(docs)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Union":
        plan = plan.children().apply(0)
    assert ["Join" in plan.children().apply(i).toString() for i in range(2)] == [False, True]


def test_matching_statistics():
    rng = np.random.default_rng(4)
    texts = [rng.integers(1, 4, rng.integers(1, 9)).tolist() for _ in range(150)]
    owner = rng.integers(0, 40, len(texts))
    line = np.array([x for t in texts for x in (*t, 0)])
    of = np.repeat(owner, [len(t) + 1 for t in texts])
    occurs = lambda part, limit: any(o < limit and part == t[k:k + len(part)] for t, o in zip(texts, owner) for k in range(len(t)))
    expected = [n for t, o in zip(texts, owner) for n in (
        *(max((k for k in range(1, end + 1) if occurs(t[end - k:end], o)), default=0) for end in range(1, len(t) + 1)), 0)]
    assert substring_index.OwnedIndex(line, of).matching_statistics(line, of).tolist() == expected


def test_near_duplicates_keep_one_of_each_group(docs):
    groups = {r[0]: r[2] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert [groups[i] for i in range(20, 24)] == [0, 1, 2, 3]
    assert groups[33] == groups[34] == groups[35] == 33
    kept = [r[0] for r in simhash_dedup.first_of_each_group(docs.union(docs)).select("doc_id").collect()]
    assert sorted(kept) == sorted(set(groups.values()))


def test_rows_repeated_many_times_keep_their_fingerprint(spark):
    text = sentence(random.Random(7), 200)
    once = spark.createDataFrame([(1, text), (None, text), (2, None)], "doc_id long, text string")
    often = once.crossJoin(spark.range(700)).drop("id").union(spark.createDataFrame([(3, text)], once.schema))
    expected = simhash_dedup.fingerprints(once.where("doc_id = 1")).first()["fingerprint"]
    found = sorted(map(tuple, simhash_dedup.fingerprints(often).collect()), key=str)
    assert found == [(1, expected), (2, 0), (3, expected), (None, expected)]


def test_close_pairs(spark):
    rng = random.Random(2)
    prints = {0, -1} | {rng.getrandbits(63) for _ in range(20)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(63), n)) for p in list(prints) for n in (1, 2, 3, 4)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = {frozenset(p) for p in combinations(prints, 2) if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= 3}
    assert {frozenset(r) for r in simhash_dedup.close_pairs(df).collect()} == near
    assert {frozenset(r) for r in fingerprints.within_radius(df).collect()} == near


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7), (None, 3)], "x int, y int")
    found = dict(connected_components(links, "x", "y").collect())
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_every_pair_of_replaced_words_leaves_a_seed():
    seeds = [{at + w for w in m} for m in decontamination.MASKS for at in range(13 - max(m))]
    assert all(any(not seed & set(pair) for seed in seeds) for pair in combinations(range(13), 2))


def test_contaminated_documents(spark):
    rng = random.Random(4)
    item, other = sentence(rng, 30), sentence(rng, 40)
    words = item.split()
    words[6] = words[17] = words[25] = "CHANGED"
    texts = [item, "x " + item.upper() + " y", " ".join(words), " ".join(item.split()[:9]), other, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    assert sorted(r[:2] for r in decontamination.overlaps(docs, items).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert sorted(r[0] for r in decontamination.without_benchmarks(docs, items).collect()) == [3, 4, 5, 6]


def test_short_items_are_found_whole(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in range(3, 13)]
    changed = [" ".join([*t.split()[:-1], "CHANGED"]) for t in items[:-2]]
    texts = [f"{sentence(rng, 20)} {t.upper()}? {sentence(rng, 20)}" for t in items] + items + changed
    found = decontamination.overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted((i + k, i, i + 3) for i in range(2, 10) for k in (0, 10))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(40))
    parts = {"aa": ["the", "ing", "ow"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, make(parts["aa" if i % 2 else "bb"]), "aa" if i % 2 else "bb") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", None), (902, "“…”", None)], "doc_id long, text string, lang string")
    found = {r[0]: r for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    both = spark.createDataFrame([(1, make(parts["aa"]) + " " + make(parts["bb"]))], "doc_id long, text string")
    assert language_id.identify(both, language_id.learn(docs)).first()["switches"] == 1


def test_without_labels_all_texts_with_letters_stay(spark):
    texts = ["some words", "один", "12 !?", "“…”", None, "", "x " * 2000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(None, "7", None)], "doc_id long, text string, lang string")
    kept = [r["doc_id"] for r in language_id.with_clear_language(docs).collect()]
    assert sorted(kept, key=str) == [0, 1, 6, None]


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "b", "c", None])) for i in range(800)] + [(900, None, "a")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by_source = (mixed["size"] * mixed["copies"]).groupby(mixed["source"].fillna("-")).sum()
    target = mixed["target"].groupby(mixed["source"].fillna("-")).first()
    assert ((by_source - target).abs() <= 26).all() and mixed["copies"].max() <= 2
    assert abs(target.sum() - 1.5 * mixed["size"].sum()) < 1e-6


def test_balance_meets_targets_of_two_columns(spark):
    rows = [(x, y, 100) for x in "ab" for y in "cd" for _ in range(10)]
    targets = {"x": {"a": 1500.0, "b": 1000.0}, "y": {"c": 900.0, "d": 1600.0}}
    rated = mixing.balance(spark.createDataFrame(rows, "x string, y string, n long"), "n", targets).toPandas()
    for column, goals in targets.items():
        assert (rated["rate"] * 100).groupby(rated[column]).sum().to_dict() == pytest.approx(goals, rel=1e-6)


def test_shards_have_exact_sizes_and_hold_every_row_once(docs):
    clashing = docs.select("doc_id", "text", docs["source"].alias("shard"))
    found = sharding.shuffle_into_shards(clashing, 5).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["nunique"]).all()
    assert sorted(found["doc_id"]) == [i for i, _ in sample()]


def test_urls(spark):
    urls = ["http://www.Example.com/en/1", "http://example.com/en/1", "http://x.net/fr/?a", "http://x.org/free-casino",
            "http://x.org/freecasino", "http://x.org/xxx#a", "http://essex.org", "http://x.com/xxx", None, "plain"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["allow", "block", "block", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert [r["rule"] for r in found][:4] == ["www.example.com/en/", "example.com/en/", "net/fr/", None]


def test_terms_in_encoded_addresses(spark):
    queries = ["free%20porn", "free%2Bcasino%3f", "%70orn", "u=http%3A%2F%2Fy.org%2F%3Fq%3Dfree%2520porn", "%25252525porn%2",
               "%ADS%BET", "caf%C3%A9porn", "100%25"]
    urls = spark.createDataFrame([(i, f"http://x.org/a%20b?{q}") for i, q in enumerate(queries)], "page_id long, url string")
    found = url_filter.judge_urls(urls).orderBy("page_id").collect()
    assert [(r["strict_terms"], r["soft_terms"]) for r in found] == [(1, 1), (0, 2), (1, 0), (1, 1), (1, 0), (0, 0), (0, 0), (0, 0)]
    assert {r["path"] for r in found} == {"/a%20b"}


def test_archives_survive_damage(spark):
    pages = [(i, f"http://x.org/{i}", f"page {i} é " * (200 if i % 2 else 1)) for i in range(6)] + [(6, None, None), (7, "u", "page 5 é " * 200)]
    path = new_dir(spark, "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = warc.read_archives(spark, path).collect()
    assert sorted(r["record_type"] for r in found) == ["response"] * 7 + ["revisit"]
    data = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    sound = list(warc.salvage(data))
    second = sound[2]
    broken = data[:second["start"] + 30] + b"\0\0\0\0" + data[second["start"] + 34:]     # made up: bytes lost within a record
    rest = list(warc.salvage(b"junk" + broken[:-5]))
    assert sum("problem" in r for r in rest) >= 2
    assert sum(r["length"] for r in rest) == len(broken) - 1
    assert {r["record_id"] for r in rest if "record_id" in r} >= {r["record_id"] for r in sound[3:-1]}


def test_archives_are_bounded_and_gaps_are_listed(spark):
    # Pages of all size classes, some equal, and a null one.
    texts = ["a" * 70_000, "é" * 40_000, "b" * 70_000, "b" * 70_000, "c" * 5_000_000, "d" * 5_000_000, "short", None] + ["e" * 1200] * 3
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string").withColumn("url", F.lit("u"))
    path = new_dir(spark, "archive")
    warc.write_archives(pages.coalesce(1), path)
    found = warc.read_archives(spark, path)
    by_file = found.groupBy("file").agg(F.max("payload_bytes").alias("most"), F.count("*").alias("n")).collect()
    assert sum(r["most"] > 1 << 22 for r in by_file) == 2 and all(r["n"] == 1 for r in by_file if r["most"] > 1 << 22)
    number = lambda name: name and int(re.search(r"\d+", name)[0])
    told = {number(r["record_id"]): (r["record_type"], number(r["refers_to"]), r["payload_bytes"], r["payload_digest"]) for r in found.collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        last = max(j for j, other in enumerate(texts) if other == text)
        revisits = len(data) >= 1000 and last != i
        assert told[i] == ("revisit" if revisits else "response", last if revisits else None, len(data), hashlib.sha1(data).hexdigest())
    gaps = new_dir(spark, "gaps")
    assert warc.quarantine_gaps(found, gaps) == 0
    # Made up for the test: an archive of noise.
    spark.createDataFrame([("noise",)], "value string").write.text(noise := new_dir(spark, "noise"))
    assert warc.quarantine_gaps(warc.read_archives(spark, noise), new_dir(spark, "gaps")) == 1


def test_reading_members_takes_linear_time():
    member = gzip.compress(b"WARC/1.0\r\nContent-Length: 3000\r\n\r\n" + random.Random(1).randbytes(3000) + b"\r\n\r\n")

    def seconds(members):
        data, began = member * members, time.process_time()
        assert len(list(warc.salvage(data))) == members
        return time.process_time() - began

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4_000)


def test_a_damaged_gzip_member_keeps_its_sound_records():
    # Made up for the test: records of one member, one of them with a wrong length.
    record = lambda i, size=4: b"WARC/1.0\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\ntext\r\n\r\n" % (i, size)
    told = lambda data: [r.get("record_id", "gap") for r in warc.salvage(data)]
    assert told(gzip.compress(record(0) + record(1, 9) + record(2)) + gzip.compress(record(3))) == ["0", "gap", "2", "3"]
    whole = gzip.compress(b"".join(map(record, range(50))), 0)
    assert told(whole) == [str(i) for i in range(50)]
    assert told(whole[:-100]) == [*map(str, range(48)), "gap"]
    assert told(whole[:-4]) == [*map(str, range(50)), "gap"]
    assert told(gzip.compress(record(0, 9))) == ["gap"]

"""Near-duplicate documents by SimHash with deletion-variant signatures.

The fingerprint of a text comes from the majority of the bits of its hashed
word runs.  Two fingerprints that differ in at most three bits have at most
one differing bit in one of their two halves.  So each half is indexed once
as it is and once with each of its bits struck out, and an equality join on
these variants finds every such pair, which the full distance then verifies.
Two halves that differ in one bit meet only under the variant that strikes out that bit,
one from the side with the bit clear and one from the side with it set; equal
halves meet once.  Exact copies share a fingerprint and enter the index once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.key_filter import sift
from tidemark.llm.tables import document_key, free_name, keep, one_of_each, table
from tidemark.llm.votes import differing_bits, hex_digits, majority_bits
from tidemark.llm.words import ascii_lower, run_text, runs_of_words, words

SHINGLE_WORDS = 3
MAX_BITS = 3


def each_text_once(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and ``text``, without repeats of the first two."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    # Kept first: Spark then knows if the list is short, and moves only the texts that are repeated.
    repeated = keep(texts.groupBy("id", "version").count().where("count > 1").select(
        F.col("id").alias("same_id"), F.col("version").alias("same_version")), "repeated-texts")
    same = F.col("id").eqNullSafe(F.col("same_id")) & (F.col("version") == F.col("same_version"))
    return texts.join(repeated, same, "left_anti").unionByName(
        texts.join(repeated, same, "left_semi").dropDuplicates(["id", "version"]))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long), one row per document.

    Null and blank texts get 0.  Rows repeated exactly count as one document.
    """
    texts = each_text_once(docs, id_col, text_col).select(
        "id", "version", runs_of_words(words(ascii_lower(F.col("text"))), shingle).alias("runs"))
    runs = texts.select("id", "version", F.posexplode_outer("runs").alias("pos", "run"))
    runs = runs.select("id", "version", "pos", run_text(F.col("pos"), F.col("run"), shingle).alias("shingle"))
    hashed = runs.select("id", "version", "pos", F.when(F.col("shingle").isNotNull(), F.xxhash64("shingle")).alias("h"))
    return majority_bits(hashed, ["id", "version"], "pos", "h").select(F.col("id").alias(id_col), "fingerprint")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in 1 to
    ``max_bits`` bits (at most 3).  ``prints`` holds each ``fingerprint`` once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints that differ in at most 3 bits")
    halves = [F.struct(F.lit(side).alias("side"),
                       F.shiftrightunsigned("fingerprint", 32 * side).bitwiseAND(F.lit(0xFFFFFFFF)).alias("half"))
              for side in (0, 1)]
    rows = prints.select("fingerprint", F.inline(F.array(*halves)))
    bits = F.array(*[F.lit(1 << bit if bit < 32 else 0).cast("long") for bit in range(33)])
    rows = rows.select("fingerprint", "side", "half", F.posexplode(bits).alias("struck", "bit"))
    slot = (F.col("side") * 33 + F.col("struck")).cast("long")
    rows = rows.select("fingerprint", (F.col("half").bitwiseAND(F.col("bit")) != 0).alias("set"),
                       (F.col("struck") == 32).alias("whole"),
                       F.shiftleft(slot, 32).bitwiseOR(F.col("half").bitwiseAND(F.bitwise_not("bit"))).alias("variant"))
    left = rows.where("whole or not set").select("variant", F.col("fingerprint").alias("a"), "whole")
    right = rows.where("whole or set").select("variant", F.col("fingerprint").alias("b"))
    # Spark would take the variants for as small as the fingerprints they come from, and broadcast them.
    close = left.join(right.hint("merge"), "variant").where(
        (~F.col("whole") | (F.col("a") < F.col("b"))) & (differing_bits(F.col("a"), F.col("b")) <= max_bits))
    return close.select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links of at
    most ``max_bits`` differing bits, the document itself included.

    Null and blank texts share the fingerprint 0 and are linked like others.
    A row without id is listed too and never names a component, so a
    component of such rows alone has a null ``component_id``.
    """
    prints = keep(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    parts = connected_components(close_pairs(classes.select("fingerprint"), max_bits), "a", "b")
    classes = classes.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the
    smallest id stays, once.  Rows without id stay, as nothing can name them.
    Different texts under one id are documents of their own."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, document_key(id_col, text_col))
    groups = near_duplicates(keyed.where(F.col(key).isNotNull()), key, text_col)
    copies = keep(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "copies")
    repeated = keyed.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    # Only texts that may have to go are moved, however long the list is.
    staying, doubtful = sift(keyed, key, copies.unionByName(repeated))
    return staying.unionByName(one_of_each(doubtful, key, but=copies)).select(docs.columns)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of near copies among all documents of a folder."""
    return near_duplicates(table(spark, folder, "documents"))

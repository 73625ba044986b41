"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, folder), works on everything the stage before
it kept, and is written to Parquet before the next one starts, so that a run
can be picked up after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import without_benchmarks
from tidemark.llm.language_id import with_clear_language
from tidemark.llm.mixing import repeat_documents
from tidemark.llm.sharding import shuffle_into_shards
from tidemark.llm.simhash_dedup import first_of_each_group
from tidemark.llm.tables import keep, table

SHARDS = 24


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in which no language has half of the text.

    Null and empty texts go with them; rows without id stay.  Rows that share an id stay or go together.
    """
    return with_clear_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Blank texts are copies of each other; rows without id stay.
    """
    return first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmarks; null and empty texts contain none."""
    return without_benchmarks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources meet their weights.

    Documents without source are a source of their own; rows without id stay once.
    """
    return repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts; adds ``shard`` and
    ``slot``, in place of columns of these names."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_clear_language),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs

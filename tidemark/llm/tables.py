"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.scratch import new_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the session's shared scratch folder and read it
    back.  What follows no longer depends on the work before it, so a lost
    executor costs only the tasks it was running."""
    path = new_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart even if several share an id: the id and a hash of the text.  Null without id."""
    return F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")))


def one_of_each(df: DataFrame, key: str, but: DataFrame | None = None) -> DataFrame:
    """``df`` with one row for each value of ``key``, without the values listed
    in ``but`` (distinct); rows without a key all stay."""
    # Kept first: Spark then knows if the lists are short.  If not, one join moves the texts, once.
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    repeated = keep(repeated if but is None else repeated.join(but, key, "left_anti"), "repeated")
    gone = repeated if but is None else but.unionByName(repeated)
    return df.join(gone, key, "left_anti").select(df.columns).unionByName(
        df.join(repeated, key, "left_semi").dropDuplicates([key]).select(df.columns))

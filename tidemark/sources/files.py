"""File-system operations through Hadoop's ``FileSystem`` API.

They run on the Spark driver and touch metadata only (directory listings,
deletes and renames); row data always moves through Spark jobs.  Any Hadoop
URI works (``file:``, ``hdfs:``, ``s3a:`` ...).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a path recursively; returns whether it existed."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or directory; the parent of ``dst`` is created first.  A
    move that the file system refuses is an error."""
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def glob_count(spark: SparkSession, pattern: str) -> int:
    """Number of paths matching a glob pattern (one listing, one count)."""
    fs, p = _fs(spark, pattern)
    st = fs.globStatus(p)
    return 0 if st is None else len(st)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible plain files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and not _hidden(s.getPath().getName()))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: first under a hidden temporary name in the
    same directory, then renamed into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    fs.mkdirs(p.getParent())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not move {tmp} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-directories of ``path`` (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and not _hidden(s.getPath().getName()))


@dataclass(frozen=True)
class DataFile:
    path: str
    relative_dir: str
    size: int


def inventory(spark: SparkSession, path: str):
    """DataFrame of every visible file below ``path``: ``path`` and
    ``length``.  A parallel Spark listing over the ``binaryFile`` source with
    the contents never read; hidden files and directories are skipped as in
    any table read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")


def data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Every visible data file below ``path`` with its directory relative to
    ``path`` (the partition) and its size.

    The inventory is a Spark job over the ``binaryFile`` source with only
    path and length selected, so file contents are never read and the listing
    runs in parallel; hidden files and directories (``_SUCCESS``,
    ``_temporary``, ``.crc`` ...) are skipped as in any table read.
    """
    if not exists(spark, path):
        return []
    root = qualify(spark, path)
    rows = inventory(spark, path).collect()
    out = []
    for r in rows:
        full = r[0]
        rel = full[len(root) + 1 :] if full.startswith(root + "/") else full.rsplit("/", 1)[-1]
        parts = rel.split("/")
        if any(_hidden(x) for x in parts):
            continue
        out.append(DataFile(full, "/".join(parts[:-1]), int(r[1])))
    return sorted(out, key=lambda f: f.path)


def by_directory(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The data files below ``path``, by directory relative to it."""
    found: dict[str, list[str]] = {}
    for f in data_files(spark, path):
        found.setdefault(f.relative_dir, []).append(f.path)
    return found


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a path that this process made deleted when it ends."""
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)


def partition_path(root: str, values: list[tuple[str, object]]) -> str:
    """Directory of one partition, e.g. ``root/eff_to_month=5999-12-31/eff_from_month=2019-04-30``."""
    return root.rstrip("/") + "".join(f"/{c}={v}" for c, v in values)


def modification_time(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")

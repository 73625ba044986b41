"""Web archives (WARC 1.0): writing with revisit records, and a reader that
survives damage.

The reader checks each record: its version line, its headers, its length, the
line ends after it, and the digest of its payload.  After a failed check it
searches for the next gzip member or version line from which a sound record
can be read, goes on there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, table
from tidemark.sources.scratch import new_dir

log = logging.getLogger(__name__)

LEAST_REVISIT_BYTES = 1000
# Largest payload, and how many records of up to that size share an archive: with 128 MB of
# payload at most, or a single record, each fits the task that reads it.
FILE_RECORDS = ((1 << 16, 2000), (1 << 22, 32), (None, 1))
END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
STARTS = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD_TYPE = ("file string, start long, length long, problem string, record_id string, record_type string, "
               "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary")


# Writing

def pick_responses(payloads: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``digest`` and ``response_id`` (the largest id) of payloads of at least
    ``least_bytes`` that occur more than once.  Expects id, digest, size."""
    large = payloads.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("response_id"), F.count("*").alias("copies"))
    return large.where("copies > 1").select("digest", "response_id")


def _line(name: str, value: Column) -> Column:
    """A header line; none for null.  Control characters would break the record's frame."""
    return F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "%20"),
                               F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to new archives below ``path``.

    A payload is stored once if it has :data:`LEAST_REVISIT_BYTES` or more:
    the page with the largest id gets the response record, the others refer to it.
    A null payload is empty; a null address leaves out its header.  Archives
    are bounded in size, see :data:`FILE_RECORDS`.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    sizes = keep(rows.select("id", "digest", "size"), "warc-sizes")
    # Kept first, so that Spark knows its size before it plans the join.
    responses = keep(pick_responses(sizes), "warc-responses")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    rows = rows.join(responses, "digest", "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), F.when(revisit, _line("WARC-Type", F.lit("revisit"))).otherwise(_line("WARC-Type", F.lit("response"))),
        _line("WARC-Record-ID", name("id")), _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", F.col("url")),
        F.when(revisit, F.concat(_line("WARC-Refers-To", name("response_id")), _line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block.cast("string"),
        F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    # The separator that the text writer puts after each value is the end of a record.
    above = -1
    for most, records in FILE_RECORDS:
        if above < largest:
            fitting = rows.where(F.col("size") > above) if most is None or largest <= most else rows.where(F.col("size").between(above + 1, most))
            fitting.select(record.alias("value")).write.mode("errorifexists" if above < 0 else "append").option(
                "lineSep", END.decode()).option("maxRecordsPerFile", records).text(path)
            above = largest if most is None else most


# Reading

class Damaged(ValueError):
    """A record that fails a check."""


def _member(data: memoryview, start: int) -> tuple[bytes, int, str]:
    """Content and end of the gzip member at ``start``, and a problem if its end is cut off."""
    unzip, content, at, step = zlib.decompressobj(31), [], start, 1 << 12
    try:
        # In growing steps: what follows the member is copied each time, and must not be the whole rest.
        while at < len(data) and not unzip.eof:
            content.append(unzip.decompress(data[at:at + step]))
            at, step = min(at + step, len(data)), min(2 * step, 1 << 20)
    except zlib.error as e:
        raise Damaged(f"gzip: {e}") from None
    return b"".join(content), at - len(unzip.unused_data), "" if unzip.eof else "gzip: member is cut off"


def _digest_matches(given: str, payload: bytes) -> bool:
    method, _, value = given.partition(":")
    if method.lower() != "sha1":
        return True
    own = hashlib.sha1(payload)
    return value.lower() == own.hexdigest() or value.upper() == base64.b32encode(own.digest()).decode()


def _record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and the position after it."""
    version = VERSION.match(data, start)
    if not version:
        raise Damaged("no version line")
    head = data.find(END, start)
    if head < 0:
        raise Damaged("headers without end")
    lines = data[version.end():head].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    body, stop = head + 4, head + 4 + int(fields["content-length"])
    if data[stop:stop + 4] != END:
        raise Damaged("length doesn't lead to the end of the record")
    block = data[body:stop]
    size = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(END)
        told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = int(told[1]) if told else len(block)
    kind = fields.get("warc-type", "")
    digest = fields.get("warc-payload-digest", "")
    if kind != "revisit" and digest and not _digest_matches(digest, block):
        raise Damaged("payload doesn't match its digest")
    value = digest.partition(":")[2]
    if len(value) == 32:
        value = base64.b32decode(value.upper()).hex()
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload_digest": value.lower() or hashlib.sha1(block).hexdigest(),
            "payload_bytes": size if kind == "revisit" else len(block), "payload": None if kind == "revisit" else block}, stop + 4


def _unit(data: bytes, start: int, starts: re.Pattern) -> tuple[list[dict], int]:
    """The plain record at ``start``, or the records and gaps of the gzip member there."""
    if starts is VERSION or data[start:start + 3] != b"\x1f\x8b\x08":
        record, stop = _record(data, start)
        return [record], stop
    content, stop, problem = _member(memoryview(data), start)
    found = [{k: v for k, v in r.items() if k not in ("start", "length")} for r in salvage(content, VERSION)]
    if problem:
        found = [*(found[:-1] if found and "problem" in found[-1] else found), {"problem": problem}]
    if found and all("problem" in r for r in found):
        raise Damaged(found[0]["problem"])
    return found, stop


def salvage(data: bytes, starts: re.Pattern = STARTS) -> Iterator[dict]:
    """All sound records of an archive, each with its ``start`` and
    ``length``, and for each stretch that gives none a gap: the same fields
    with the first ``problem`` found there.  Together they cover every byte.
    Records and gaps within a gzip member have the start and length of the member.
    ``starts`` tells where to go on after damage."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            records, stop = _unit(data, at, starts)
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {"start": at, "length": stop - at, **record}
        at = stop
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``, plain or gzipped by
    record; gaps have a ``problem``, records don't.  A task holds one archive
    at a time, which may have up to 2 GB."""
    schema = RECORD_TYPE if with_payload else RECORD_TYPE.replace(", payload binary", "")
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    target = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    rows.append({n: record.get(n) for n in names} | {"file": file.as_py()})
                    size += record["length"]
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, target)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, target)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, schema)


def quarantine_gaps(found: DataFrame, path: str) -> int:
    """Write the gaps among what :func:`read_archives` has found to a new table:
    ``file``, ``start``, ``length`` and ``problem``.  Returns how many there are, and logs it if any."""
    found.where("problem is not null").select("file", "start", "length", "problem").write.parquet(path)
    lost = found.sparkSession.read.parquet(path).agg(F.count("*"), F.sum("length")).first()
    if lost[0]:
        log.warning("%d unreadable gaps of %d bytes in all are listed in %s", *lost, path)
    return lost[0]


def archive_pages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Archive all pages of a folder and list what the archives hold.  What
    can't be read back is listed at ``quarantine``, by default in the scratch folder."""
    path = new_dir(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    rows = keep(read_archives(spark, path, with_payload=False), "warc-records")
    quarantine_gaps(rows, quarantine or new_dir(spark, "warc-gaps"))
    return rows.where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri")

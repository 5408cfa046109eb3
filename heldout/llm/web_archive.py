"""WARC archives with an index, and ranged reads through it.

Every task writes its pages to archives of a bounded size, each record
compressed by itself, and returns the index: archive, offset, length, URL and
digest of each record.  The payloads are never shuffled.  Reading sorts the
wanted records by place, joins neighbouring ranges and fetches each joined
range with one read.

Of pages with equal payloads one is stored whole, the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.sizes import broadcast_if_small
from heldout.sources.files import qualified
from heldout.sources.tables import new_run_dir, read_table, save_table

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 2 << 20
TASK_BYTES = 16 << 20
GAP_BYTES = 64 << 10
COMPRESSION = 4
END = "\r\n\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of a string or binary column in upper-case base 32."""
    hexadecimal = F.sha1(data.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def archive_records(pages: DataFrame, smallest_revisit: int, run_dir: str) -> DataFrame:
    """``page_id, url, digest, refers_to, record``: every page as a WARC record."""
    payload = F.coalesce("html", F.lit(""))
    described = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copies = (
        described.where(F.octet_length("payload") >= smallest_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    )
    copies = broadcast_if_small(save_table(copies, f"{run_dir}/copies"))
    rows = described.join(copies, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = rows.withColumn("refers_to", refers_to)
    revisit = F.col("refers_to").isNotNull()
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    return rows.withColumn("block", block).select("page_id", "url", "digest", "refers_to", F.concat(header, F.lit(END), F.col("block")).alias("record"))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` as WARC files below a new ``path`` and returns their index.

    The index has one row per page: ``page_id, url, digest, archive, start,
    length``.  A null html is an empty payload.  Payloads of at least
    ``smallest_revisit`` bytes are stored once, by the largest ``page_id`` that
    has them.  Rows with a null id revisit any page with an id and the same
    payload.  Repeated rows get a record each.

    A task that is repeated writes new archives.  The index names only those
    of the attempts that counted; nothing reads the others.
    """
    records = archive_records(pages, smallest_revisit, path)
    folder = qualified(pages.sparkSession, f"{path}/warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        attempt, number, file, at = TaskContext.get().taskAttemptId(), 0, None, 0
        try:
            for batch in batches:
                archives, starts, lengths = [], [], []
                for record in batch.column("record"):
                    member = gzip.compress(record.as_py().encode() + END.encode(), COMPRESSION, mtime=0)
                    if file is None or at >= ARCHIVE_BYTES:
                        if file is not None:
                            file.close()
                        name, number, at = f"{attempt:09d}-{number:05d}.warc.gz", number + 1, 0
                        file = system.open_output_stream(f"{root}/{name}", compression=None)
                    file.write(member)
                    archives.append(name)
                    starts.append(at)
                    lengths.append(len(member))
                    at += len(member)
                places = [pa.array(archives, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.record_batch(
                    [*(batch.column(c) for c in ("page_id", "url", "digest")), *places],
                    names=["page_id", "url", "digest", "archive", "start", "length"],
                )
        finally:
            if file is not None:
                file.close()

    kind = pages.schema["page_id"].dataType.simpleString()
    index = records.select("page_id", "url", "digest", "record").mapInArrow(
        write, f"page_id {kind}, url string, digest string, archive string, start long, length long"
    )
    return save_table(index, f"{path}/index")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI in Spark's form, for use inside a task."""
    for spark_form, plain in (("file:/", "/"), ("s3a://", "s3://")):
        if uri.startswith(spark_form):
            uri = plain + uri.removeprefix(spark_form).lstrip("/" if plain == "/" else "")
    return fs.FileSystem.from_uri(uri)


def parse_record(record: bytes) -> tuple[int, str, str, str | None]:
    """Payload size, payload digest, type and referred record of a WARC record; checks a stored payload."""
    head, http, payload = record.removesuffix(END.encode()).split(END.encode(), 2) if record.count(END.encode()) > 2 else (*record.split(END.encode())[:2], b"")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), found) != (size, digest):
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its payload digest")
    refers_to = fields.get("WARC-Refers-To")
    return size, digest, fields["WARC-Type"], refers_to and refers_to.removeprefix("<urn:page:").removesuffix(">")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records of ``index``, or of any selection of its rows, read from the archives below ``path``.

    Returns ``page_id, url, record``.
    """
    folder = qualified(index.sparkSession, f"{path}/warc")
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    wanted = index.select("page_id", "url", "archive", "start", "length")
    wanted = wanted.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        opened, file = None, None
        for batch in batches:
            archives, starts, lengths = (batch.column(c).to_pylist() for c in ("archive", "start", "length"))
            first = 0
            while first < len(archives):
                last = first
                while (
                    last + 1 < len(archives) and archives[last + 1] == archives[first]
                    and starts[last + 1] - starts[last] - lengths[last] <= GAP_BYTES
                    and starts[last + 1] + lengths[last + 1] - starts[first] <= READ_BYTES
                ):
                    last += 1
                if archives[first] != opened:
                    opened, file = archives[first], system.open_input_file(f"{root}/{archives[first]}")
                data = memoryview(file.read_at(starts[last] + lengths[last] - starts[first], starts[first]))
                places = [starts[i] - starts[first] for i in range(first, last + 1)]
                rows = [gzip.decompress(data[at : at + lengths[first + i]]) for i, at in enumerate(places)]
                part = batch.slice(first, last + 1 - first)
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(rows, pa.binary())], names=["page_id", "url", "record"])
                first = last + 1

    kind = index.schema["page_id"].dataType.simpleString()
    return wanted.mapInArrow(read, f"page_id {kind}, url string, record binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``pages`` as WARC archives, reads every record back and says what it holds."""
    path = new_run_dir(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), path)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, kind, refers_to = zip(*[parse_record(r) for r in batch.column("record").to_pylist()], strict=True)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(size, pa.int64()), *(pa.array(c, pa.string()) for c in (digest, kind, refers_to))]
            yield pa.record_batch(columns, names=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    described = read_records(index, path).mapInArrow(
        describe, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return described.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url"
    )

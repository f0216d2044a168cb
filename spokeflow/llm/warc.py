"""Web archives: pages written as WARC records and read back in sequence.

Every record is a gzip member of its own.  Spark writes the members as the lines
of a text file: a member's last byte is the highest byte of the record's size, which
is zero below 16 MB, so it serves as the end of the line and the file holds nothing but
members.  (A larger record is followed by an empty member.)  So archives can lie in
any store that Spark writes to.

A payload that another record has is not stored again: a revisit record refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import output_path

#: Shorter payloads are stored each time.
LEAST_SHARED = 100
#: An archive has at most so many records, and bytes of payloads before compression: readers
#: load a file whole, and Spark reads none above 2 GB.
RECORDS_PER_FILE = 5_000
FILE_BYTES = 2_000_000_000
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and body of the HTTP response that the block holds."""
        head, _, body = self.block.partition(b"\r\n\r\n")
        return _fields(head), body


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def page_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """The gzip member of a page's record: a response, or a revisit of the record of ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    lines += [f"WARC-Record-ID: <urn:page:{page}>"] if page is not None else []
    lines += [f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}"] if url else []
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Records of an archive given in chunks of any size, one gzip member at a time.

    Raises ``ValueError`` where the framing, a content length or a digest is wrong.
    """
    member, held = zlib.decompressobj(31), bytearray()
    started = False
    for chunk in chunks:
        while chunk:
            held += member.decompress(chunk)
            started, chunk = True, member.unused_data
            if member.eof:
                if held:
                    yield _record(bytes(held))
                member, held, started = zlib.decompressobj(31), bytearray(), False
    if started:
        raise ValueError("the archive ends within a record")


def _record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _fields(head)
    size = int(headers.get("content-length", -1))
    if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
        raise ValueError(f"not a whole record: {head[:200]!r}")
    record = Record(headers, rest[:size])
    checked = [("warc-block-digest", record.block)]
    if headers["warc-type"] == "response":
        checked.append(("warc-payload-digest", record.http[1]))
    for name, content in checked:
        if name in headers and headers[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
            raise ValueError(f"{name} is wrong in {headers.get('warc-record-id')}")
    return record


def _members(date: str):
    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page", "url", "payload", "digest", "refers_to")), strict=True)
            members = [page_record(*row, date) for row in rows]
            lines = [m[:-1] if m[-1] == 0 else m + _EMPTY_MEMBER[:-1] for m in members]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["member"])

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each row of ``pages``, with the page in UTF-8 as payload.

    Of equal payloads of at least 100 bytes, that with the smallest id is stored (each of
    the rows, if several have this id); the others refer to it.  A null page is empty.  A
    null id is never referred to: without another id the rows are all stored.

    Pages too large for an archive with the usual number of records go to archives of their own,
    with fewer.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    sizes = output_path(pages.sparkSession, "payload-sizes")
    rows.select("id", "digest", F.length("payload").alias("size")).write.parquet(sizes)
    known = pages.sparkSession.read.parquet(sizes)
    shared = known.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n")
    index = output_path(pages.sparkSession, "shared-payloads")
    shared.write.parquet(index)  # a stored table has a known size: Spark broadcasts it only while it is small
    first = pages.sparkSession.read.schema(shared.schema).parquet(index)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    records = rows.join(first, "digest", "left").select(F.col("id").cast("string").alias("page"), "url", "payload", "digest", refers_to.alias("refers_to"))
    usual, largest = FILE_BYTES // RECORDS_PER_FILE, known.agg(F.max("size")).first()[0] or 0
    parts = [(records, RECORDS_PER_FILE)]
    if largest > usual:
        large = F.length("payload") > usual
        parts = [(records.where(~large), RECORDS_PER_FILE), (records.where(large), max(1, FILE_BYTES // largest))]
    for k, (part, most) in enumerate(parts):
        members = part.mapInArrow(_members(date), "member binary").select(F.col("member").cast("string").alias("value"))
        members.write.mode("append" if k else "error").option("lineSep", "\0").option("maxRecordsPerFile", most).text(path)


def read_archives(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """A row for each record of the archives in a folder: ``page_id`` as a string, ``url``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``, ``refers_to``
    and, if wanted, the ``payload`` that the record holds."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def row(record: Record) -> tuple:
        h = record.headers
        http, body = record.http
        page, refers_to = (h[k][len("<urn:page:") : -1] if k in h else None for k in ("warc-record-id", "warc-refers-to"))
        return page, h.get("warc-target-uri"), int(http["content-length"]), h["warc-payload-digest"].removeprefix("sha256:"), h["warc-type"], refers_to, body if keep_payload else None

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                data, rows = memoryview(content.as_buffer()), []
                for record in read_records(bytes(data[k : k + (1 << 16)]) for k in range(0, len(data), 1 << 16)):
                    rows.append(row(record))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = files.mapInArrow(run, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
    return found if keep_payload else found.drop("payload")


def pages_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and list the records from the archives."""
    path = output_path(spark, "archives")
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )

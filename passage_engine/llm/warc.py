"""WARC archives: written as one gzip stream, normalised to a member per record, and read back.

Many tools write an archive as a single gzip stream, which can only be read
from its start.  The normaliser inflates such a file once, in pieces, writes
each record as a gzip member of its own, and stores beside the archive an
index of offsets, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.llm.steps import buckets, stored
from passage_engine.session import read_table, work_location

PIECE = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str):
    """The file system of a folder's URI or path, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, with the full payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            *([f"WARC-Target-URI: {uri}"] if uri else []), f"WARC-Payload-Digest: sha1:{digest}",
            *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"] if refers_to is not None else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(block: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and raw bytes of each record of an uncompressed WARC stream."""
    buffer = bytearray()

    def fill(n: int) -> None:
        while len(buffer) < n:
            if not (piece := stream.read(PIECE)):
                raise EOFError("the archive ends inside a record")
            buffer.extend(piece)

    while True:
        if not buffer:
            buffer.extend(stream.read(PIECE))
            if not buffer:
                return
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            fill(len(buffer) + 1)
        head = headers(bytes(buffer[:end]))
        size = end + 4 + int(head["content-length"]) + 4
        fill(size)
        yield head, bytes(buffer[:size])
        del buffer[:size]


def with_record_types(pages: DataFrame) -> DataFrame:
    """pages (page_id, url, html) with refers_to: of equal payloads the largest page_id is stored, the others revisit it."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha2(html, 256).alias("same"))
    stored_page = keyed.groupBy("same").agg(F.max("page_id").alias("kept"))
    revisits = keyed.join(stored_page, "same").where("page_id < kept").select("page_id", F.col("kept").alias("refers_to"))
    return pages.select("page_id", "url", html.alias("html")).join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html, refers_to) as archives of one gzip stream each; returns their names.

    Every attempt of a task writes a file of its own; only the names that
    finished tasks return count, so a lost executor leaves no half archive.
    """

    def write(batches):
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system, base = _store(folder)
                system.create_dir(base, recursive=True)
                name = f"crawl-{uuid.uuid4().hex}.warc.gz"
                raw = system.open_output_stream(posixpath.join(base, name), compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                payload = html.encode()
                out.write(record(page_id, url, payload, payload_digest(payload), refers_to))
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive with a gzip member per record and a sidecar index; returns the new names.

    The sidecar `<archive>.idx` has a line per record: its id, offset and length.
    """

    def rewrite(batches):
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                system, base = _store(source)
                sink, to = _store(target)
                sink.create_dir(to, recursive=True)
                new, at = f"{uuid.uuid4().hex}-{name}", 0
                with system.open_input_stream(posixpath.join(base, name), compression=None) as raw, \
                        sink.open_output_stream(posixpath.join(to, new), compression=None) as out, \
                        sink.open_output_stream(posixpath.join(to, f"{new}.idx"), compression=None) as index:
                    for head, whole in records(gzip.GzipFile(fileobj=raw)):
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(whole) + pack.flush()
                        out.write(member)
                        index.write(f"{head['warc-record-id']} {at} {len(member)}\n".encode())
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [new]})

    return archives.mapInArrow(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Each record of normalised archives, reached through the offset index.

    payload_digest and payload_bytes of a response are taken from the payload
    itself; a payload that does not fit its header's digest fails the job.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def page(urn: str | None) -> int | None:
        return None if urn is None else int(urn.strip("<>").rpartition(":")[2])

    def read(batches):
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                system, base = _store(folder)
                with system.open_input_stream(posixpath.join(base, f"{name}.idx"), compression=None) as f:
                    index = [line.split() for line in io.BytesIO(f.read())]
                rows = []
                with system.open_input_file(posixpath.join(base, name)) as archive:
                    for urn, at, size in index:
                        archive.seek(int(at))
                        whole = gzip.decompress(archive.read(int(size)))
                        head, _, rest = whole.partition(b"\r\n\r\n")
                        head = headers(head)
                        http, _, payload = rest[:int(head["content-length"])].partition(b"\r\n\r\n")
                        digest, n = head["warc-payload-digest"].partition(":")[2], int(headers(http)["content-length"])
                        if head["warc-record-id"] != urn.decode() or head["warc-type"] == "response" and (payload_digest(payload), len(payload)) != (digest, n):
                            raise ValueError(f"record {urn.decode()} of {name} is damaged")
                        rows.append((page(head["warc-record-id"]), n, digest, head["warc-type"], page(head.get("warc-refers-to"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, normalise the archives, and report what reading them back gives."""
    return archive_round_trip(read_table(spark, sf_dir, "pages"), work_location(spark, "crawl"))


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write, normalise and read back pages (page_id unique; url and html may be null) under a folder."""
    raw, ready = f"{folder}/stream", f"{folder}/members"
    whole = stored(write_archives(with_record_types(pages), raw), "archives")
    tasks = buckets(pages.sparkSession)  # names are small, but the archives behind them are not
    members = stored(normalise_archives(whole.repartition(tasks, "archive"), raw, ready), "members")
    return read_archives(members.repartition(tasks, "archive"), ready)

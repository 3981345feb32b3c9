"""Write web pages as WARC archives whose records can be read one by one.

Crawlers often leave one gzip stream for a whole archive, which can only be read
from its start. The normaliser inflates such a stream once and writes every
record as a gzip member of its own, with an index of offsets beside the archive.
On the way, pages whose payload another page already has become revisit records.

Tasks write archives straight to the shared folder under fresh names. The rows
that a task returns name its files, so files of failed attempts are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.common import pick, store
from tallykit.session import new_run_dir

GZIP = 31  # zlib's window setting for gzip streams


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_id(record: str | None) -> int | None:
    """The page that a record id names."""
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def response(page: int | None, url: str, payload: bytes, digest: str) -> bytes:
    """A response record with its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = url.replace("\r", "%0D").replace("\n", "%0A")
    return record({"WARC-Type": "response", "WARC-Record-ID": record_id(page), "WARC-Target-URI": target,
                   "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}, http + payload)


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": str(len(block))}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder. ``s3a`` and ``s3n``, Hadoop's names for S3, are opened as ``s3``."""
    scheme, sign, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if sign and scheme in ("s3a", "s3n") else uri)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of the next record, or None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return headers, block


def revisit(headers: dict[str, str], block: bytes, refers_to: int) -> tuple[dict[str, str], bytes]:
    """The record without its payload, pointing to the page that has it."""
    return ({**headers, "WARC-Type": "revisit", "WARC-Refers-To": record_id(refers_to),
             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
            block[:block.index(b"\r\n\r\n") + 4])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   archive_bytes: int = 1 << 26, archive_records: int = 20_000) -> DataFrame:
    """Write pages as archives of one gzip stream each; returns id, archive, number and digest of every record."""
    source = pick(pages, id=id_col, url=url_col, html=html_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_, root = open_folder(folder)
        store_.create_dir(root)
        out, squeeze, size, rows = None, None, 0, []
        for batch in batches:
            for page, url, html in zip(*batch.columns):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, squeeze, size, rows = store_.open_output_stream(posixpath.join(root, name), compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0, []
                payload = (html.as_py() or "").encode()
                digest = payload_digest(payload)
                data = response(page.as_py(), url.as_py() or "", payload, digest)
                out.write(squeeze.compress(data))
                size += len(data)
                rows.append((page.as_py(), name, len(rows), digest))
                if size >= archive_bytes or len(rows) >= archive_records:
                    out.write(squeeze.flush())
                    out.close()
                    out = None
                    yield _batch(rows, "id archive number digest")
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield _batch(rows, "id archive number digest")

    return source.mapInArrow(write, "id long, archive string, number long, digest string")


def normalise(archives: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrite archives (archive, changes) from ``folder`` to ``target``, one gzip member per record.

    ``changes`` lists (number, refers_to) of the records to turn into revisits.
    Beside each archive lies its index, a JSON line per record with its id, type,
    offset and length. Returns archive (the new name) and records (their number).
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = open_folder(folder)
        sink, into = open_folder(target)
        sink.create_dir(into)
        for batch in batches:
            for archive, changes in zip(*(column.to_pylist() for column in batch.columns)):
                refers = {c["number"]: c["refers_to"] for c in changes}
                name, at, number, rows = f"{uuid.uuid4().hex}.warc.gz", 0, 0, []
                with (source.open_input_stream(posixpath.join(root, archive), compression=None) as packed,
                      gzip.GzipFile(fileobj=packed) as stream,
                      sink.open_output_stream(posixpath.join(into, name), compression=None) as out):
                    while found := read_record(stream):
                        headers, block = revisit(*found, refers[number]) if number in refers else found
                        squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = squeeze.compress(record(headers, block)) + squeeze.flush()
                        out.write(member)
                        rows.append({"record": headers["WARC-Record-ID"], "type": headers["WARC-Type"], "offset": at, "length": len(member)})
                        at, number = at + len(member), number + 1
                with sink.open_output_stream(posixpath.join(into, f"{name}.index.jsonl"), compression=None) as index:
                    index.write("".join(json.dumps(row) + "\n" for row in rows).encode())
                yield _batch([(name, number)], "archive records")

    return archives.mapInArrow(rewrite, "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives (archive) through their indexes: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                path, rows = posixpath.join(root, archive), []
                with source.open_input_stream(f"{path}.index.jsonl", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with source.open_input_file(path) as file:
                    for entry in entries:
                        member = zlib.decompress(file.read_at(entry["length"], entry["offset"]), GZIP)
                        headers, block = read_record(io.BytesIO(member))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, size = headers["WARC-Type"], int(http.rpartition(b": ")[2])
                        digest = payload_digest(payload) if kind == "response" else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((page_id(headers["WARC-Record-ID"]), size, digest, kind, page_id(headers.get("WARC-Refers-To"))))
                yield _batch(rows, "page_id payload_bytes payload_digest record_type refers_to")

    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write pages as archives with an index, and read them back.

    Of pages with equal payloads, null counting as empty, the one with the
    largest id is the response and the others revisit it. Rows that repeat this
    id are responses too, as are rows without an id. Returns a row per input row.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    open_folder(folder)  # fails before any work if it can't be opened
    records = store(write_archives(pages, f"{folder}/streams", id_col, url_col, html_col), "records")
    last = records.groupBy("digest").agg(F.max("id").alias("refers_to"))
    changes = records.join(last, "digest").filter("id < refers_to").groupBy("archive").agg(
        F.collect_list(F.struct("number", "refers_to")).alias("changes"))  # at most an archive's records
    archives = records.select("archive").distinct()
    count = archives.count()
    if not count:
        return read_archives(archives, folder)
    nothing = F.array().cast("array<struct<number:bigint,refers_to:bigint>>")
    work = archives.join(changes, "archive", "left").select("archive", F.coalesce("changes", nothing).alias("changes"))
    # A set number of partitions keeps one archive a task, though the rows that name them are few.
    return read_archives(normalise(work.repartition(count), f"{folder}/streams", f"{folder}/archives"), f"{folder}/archives")


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "number": pa.int64(), "records": pa.int64(), "page_id": pa.int64(),
             "payload_bytes": pa.int64(), "refers_to": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names.split(), columns)], names=names.split())

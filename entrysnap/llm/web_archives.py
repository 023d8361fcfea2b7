"""Web pages in WARC files, written and read piece by piece.

Payloads travel as rows of one chunk each, with the record's number, the chunk's number
and the size and digest of the payload up to there. A task holds one chunk at a time, not
a whole payload, however large the record is.

Payloads that several records share are stored once: one record is the response, the
others are revisits that refer to it. Each file is a series of gzip members, one for each
record, as crawlers write them. A manifest lists the files of successful tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.storage import saved
from entrysnap.sources.checkpoints import job_folder
from entrysnap.sources.tables import read_table

CHUNK_BYTES = 1 << 20
#: A task starts a new file once its file is larger than this.
FILE_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = pa.schema([("record", pa.int64()), ("n_bytes", pa.int64()), ("digest", pa.string())])
ENTRY = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                   ("n_bytes", pa.int64()), ("digest", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_()),
                   ("data", pa.binary())])
ENTRY_COLUMNS = ("record_id string, record_type string, url string, refers_to string, n_bytes long, digest string, "
                 "chunk long, last boolean, data binary")


class RunningDigest:
    """Size and base-32 SHA-1 of the chunks so far."""

    def __init__(self):
        self.sha, self.n_bytes = hashlib.sha1(), 0

    def add(self, data) -> None:
        self.sha.update(data)
        self.n_bytes += len(data)

    def text(self) -> str:
        return b32encode(self.sha.digest()).decode()


def chunked(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of ``pages`` (``page_id``, ``url``, ``html``): ``record`` numbers the
    rows, ``n_bytes`` and ``digest`` describe the payload up to a chunk's end, and ``last``
    marks its last chunk. A null or empty payload has one empty chunk."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are numbered within their task. Only what a task finishes is stored.
        record, state = (TaskContext.get().partitionId() << 33) - 1, None
        for batch in batches:
            rows = []
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("data")):
                if chunk == 0:
                    record, state = record + 1, RunningDigest()
                state.add(data.as_buffer())
                rows.append((record, state.n_bytes, state.text()))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK)] if rows else [[]] * 3
            yield pa.record_batch([*columns, *batch.columns], names=[*CHUNK.names, *batch.schema.names])

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    n_chunks = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1)).cast("long")
    rows = rows.select("*", n_chunks.alias("n")).select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("chunk"))
    start = (F.col("chunk") * chunk_bytes + 1).cast("int")
    rows = rows.select("page_id", "url", "chunk", (F.col("chunk") == F.col("n") - 1).alias("last"),
                       F.substring("payload", start, F.lit(chunk_bytes)).alias("data"))
    return rows.mapInArrow(digested, "record long, n_bytes long, digest string, page_id long, url string, chunk long, "
                                     "last boolean, data binary")


def repeated_payloads(chunks: DataFrame, least_bytes: int) -> DataFrame:
    """Per record its payload's size and digest, and the record that has the payload: of
    equal payloads of at least ``least_bytes`` that with the largest page id."""
    ends = chunks.where("last").select("record", "page_id", F.col("n_bytes").alias("payload_bytes"),
                                       F.col("digest").alias("payload_digest"), F.shiftright("record", 33).alias("task"))
    payload = ["payload_digest", "payload_bytes"]
    # First within each writing task, so a payload that very many pages share is spread.
    largest = F.max(F.struct("page_id", "record")).alias("response")
    within = ends.where(F.col("payload_bytes") >= least_bytes).groupBy(*payload, "task").agg(largest)
    overall = within.groupBy(*payload).agg(F.max("response").alias("response"))
    response = within.drop("response").join(overall, payload)
    return ends.join(response, [*payload, "task"], "left").select(
        "record", *payload, F.when(F.col("response.record") != F.col("record"), F.col("response")).alias("response"))


def record_id(page_id: int | None, record: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{record}>"


class ArchiveWriter:
    """Writes records one after the other, each in chunks."""

    def __init__(self, uri: str, date: str):
        files, path = fs.FileSystem.from_uri(uri)
        self.out, self.uri, self.date, self.n_records, self.member = files.open_output_stream(path), uri, date, 0, None

    def _write(self, data) -> None:
        self.out.write(self.member.compress(data))

    def start(self, row: dict) -> None:
        """Begins the record of a chunk row with the payload's size, digest and response."""
        response = row["response"]
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n").encode()
        fields = [("WARC-Type", "revisit" if response else "response"), ("WARC-Record-ID", record_id(row["page_id"], row["record"])),
                  ("WARC-Date", self.date), ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"),
                  ("Content-Type", "application/http; msgtype=response"),
                  ("Content-Length", len(http) + (0 if response else row["payload_bytes"]))]
        if row["url"] is not None:
            # Spaces, line ends and other characters that a header cannot hold are escaped.
            fields.append(("WARC-Target-URI", quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~")))
        if response:
            fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(response["page_id"], response["record"]))]
        self.member = zlib.compressobj(wbits=31)
        self._write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode())
        self._write(http)
        self.n_records += 1

    def add(self, data) -> None:
        self._write(data)

    def end(self) -> None:
        self._write(b"\r\n\r\n")
        self.out.write(self.member.flush())

    def close(self) -> tuple[str, int]:
        self.out.close()
        return self.uri, self.n_records


def write_archives(chunks: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   date: datetime | None = None) -> DataFrame:
    """Writes the records of a stored chunk table to files below ``folder``, a URI that every
    executor reaches, and returns the manifest (``uri``, ``n_records``)."""
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, files = None, []
        for batch in batches:
            payloads = batch.column("data")
            for row, data in zip(batch.drop_columns(["data"]).to_pylist(), payloads):
                if row["chunk"] == 0:
                    if out and out.out.tell() > file_bytes:
                        files.append(out.close())
                        out = None
                    out = out or ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.gz", written)
                    out.start(row)
                if not row["response"]:
                    out.add(data.as_buffer())
                if row["last"] or row["response"]:
                    out.end()
        if out:
            files.append(out.close())
        yield pa.record_batch([pa.array([f[k] for f in files], t) for k, t in enumerate((pa.string(), pa.int64()))],
                              names=["uri", "n_records"])

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    rows = chunks.repartition("record").join(repeated_payloads(chunks, least_bytes), "record")
    # Of a revisit only the first row is needed.
    rows = rows.where(F.col("response").isNull() | (F.col("chunk") == 0)).drop("n_bytes", "digest")
    return saved(rows.sortWithinPartitions("record", "chunk").mapInArrow(write, "uri string, n_records long"), "archive-manifest")


def header_fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {k.strip().lower(): v.strip() for k, v in (line.decode("utf-8", "replace").split(":", 1) for line in lines if b":" in line)}


def read_records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The response and revisit records of an open archive as rows of one chunk each.

    Size and digest of a response are those of the payload read so far, and have to agree
    with its header at the end. Those of a revisit come from its header."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = header_fields(lines)
            left, kind = int(fields["content-length"]), fields["warc-type"]
            if kind not in ("response", "revisit"):
                while left:
                    left -= len(lines.read(min(left, chunk_bytes)))
                continue
            at = lines.tell()
            http = header_fields(lines)
            left -= lines.tell() - at
            about = (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"))
            declared = fields["warc-payload-digest"].removeprefix("sha1:")
            if kind == "revisit":
                yield *about, int(http["content-length"]), declared, 0, True, None
                continue
            state, chunk = RunningDigest(), 0
            while True:
                data = lines.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{about[0]} ends early")
                left -= len(data)
                state.add(data)
                if not left and state.text() != declared:
                    raise ValueError(f"{about[0]} has another payload than its header says")
                yield *about, state.n_bytes, state.text(), chunk, not left, data
                if not left:
                    break
                chunk += 1


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records in the files of ``manifest``, one row for each chunk, one task a file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            files, path = fs.FileSystem.from_uri(uri)
            rows, size = [], 0
            with files.open_input_stream(path) as stream:
                for row in read_records(io.BufferedReader(stream), chunk_bytes):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > 8 * CHUNK_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    return manifest.select("uri").repartition(max(manifest.count(), 1)).mapInArrow(read, ENTRY_COLUMNS)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and returns
    the manifest. Other columns are left out.

    A null ``html`` is an empty payload. A null ``url`` gives a record without one, a null
    ``page_id`` one without a number. Rows with one id, repeated rows too, are records of
    their own; of those with equal payloads and ids one is the response."""
    return write_archives(saved(chunked(pages, chunk_bytes), "page-chunks", "zstd"), folder, least_bytes, file_bytes)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ``pages`` table to archives and lists their records as read back: the
    page, its payload's size and digest, and for revisits the page that has the payload."""
    manifest = archive_pages(read_table(spark, folder, "pages"), job_folder(spark, "archives"))
    page = F.try_element_at(F.split("record_id", ":"), F.lit(3))
    response = F.try_element_at(F.split("refers_to", ":"), F.lit(3))
    return read_archives(manifest).where("last").select(
        F.when(page != "", page).cast("long").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.when(response != "", response).cast("long").alias("refers_to"))

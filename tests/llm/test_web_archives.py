"""Pages written to WARC files and read back."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from entrysnap.llm.web_archives import archive_pages, read_archives, read_records
from entrysnap.sources.checkpoints import job_folder

LONG = "long text, é " * 90
# Made-up pages: (id, url, html).
PAGES = [(1, "http://a b\r\nX: y/ü?q=1%20", LONG), (2, None, LONG), (None, "u", None), (3, "u", ""), (3, "u", ""), (4, "v", "ü€" * 333),
         (5, "v", LONG), (6, "v", "short"), (7, "v", "short"), (None, "w", "short")]


def digest(text):
    return b32encode(sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("chunk_bytes,file_bytes", [(7, 1), (1 << 20, 1 << 30)])
def test_pages_come_back(spark, chunk_bytes, file_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS record", "'x' AS data")
    manifest = archive_pages(pages, job_folder(spark, "archives"), 6, chunk_bytes, file_bytes)
    rows = sorted(read_archives(manifest, 11).collect(), key=lambda r: (r.record_id, r.chunk))
    ends = [r for r in rows if r["last"]]
    assert len(ends) == len(PAGES) == sum(r.n_records for r in manifest.collect())
    pages_of = [r.record_id.split(":")[2] for r in ends]
    assert sorted(pages_of) == sorted("" if p is None else str(p) for p, _, _ in PAGES)
    html = {"" if p is None else str(p): h for p, _, h in PAGES if p}
    for page, end in zip(pages_of, ends):
        if page:
            assert (end.n_bytes, end.digest) == (len(html[page].encode()), digest(html[page]))
            # Equal payloads of 6 bytes or more are kept once, with the largest page.
            assert end.record_type == ("revisit" if page in "12" else "response")
            assert (end.refers_to or "::").split(":")[2] == ("5" if page in "12" else "")
        if end.record_type == "response" and page:
            payload = b"".join(r.data for r in rows if r.record_id == end.record_id)
            assert payload.decode() == html[page] and all(len(r.data) <= 11 for r in rows if r.data)
    assert {r.url for r in ends} == {"http://a%20b%0D%0AX:%20y/%C3%BC?q=1%20", None, "u", "v", "w"}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(archive_pages(none, job_folder(spark, "archives"))).count() == 0


def record(payload, declared):
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a:b>\r\nWARC-Payload-Digest: sha1:{digest(declared)}\r\nContent-Length: {len(http) + len(declared)}\r\n\r\n"
    return gzip.compress(head.encode() + http + payload.encode() + b"\r\n\r\n")


def test_damaged_records_are_noticed(tmp_path):
    info = gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")

    def read(data):
        path = tmp_path / "a.warc.gz"
        path.write_bytes(data)
        with open(path, "rb") as f:
            return [r[-1] for r in read_records(f)]

    assert read(info + record("text", "text") + record("", "")) == [b"text", b""]
    with pytest.raises(ValueError, match="another payload"):
        read(record("text", "best"))
    with pytest.raises(EOFError):
        read(record("", "a long text"))
    with pytest.raises(ValueError, match="not a WARC"):
        read(gzip.compress(b"hello\n"))

import struct

import pytest
import zstandard

from segmenta.llm import warc

HTML = [None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1", "<p>a</p>", "x" * 300_000, "<p>a</p>", "\x00"]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    texts = HTML + [f"<html><body>page {i} of the same site</body></html>" * 5 for i in range(300)]
    urls = ["http://x.org/a b\r\nWARC-Type: fake", None, "http://ü.org/?q=%20#t"]
    pages = spark.createDataFrame([(i, urls[i % 3], t) for i, t in enumerate(texts)], "page_id bigint, url string, html string").selectExpr("*", "1 as digest", "2 as n")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(pages.repartition(3)).collect()}
    want = {}
    for i, text in enumerate(texts):
        held = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        want[i] = (len(held), warc.payload_digest(held), *(("response", None) if last == i else ("revisit", last)))
    assert got == want
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_dictionary_payloads_and_damage(spark):
    records = [warc.record(i, f"http://x.org/{i}", f"<p>{'same words ' * 9}{i}</p>".encode(), None, "2024-01-01T00:00:00Z") for i in range(400)]
    held = warc.archive(records)
    magic, size = struct.unpack_from("<II", held)
    assert magic == warc.DICTIONARY_FRAME
    assert [content for _, content in warc.frames(held)] == records
    packed = zstandard.ZstdCompressor().compress(held[8:8 + size])  # a compressed dictionary is allowed too
    assert [c for _, c in warc.frames(struct.pack("<II", magic, len(packed)) + packed + held[8 + size:])] == records
    wrong = zstandard.ZstdCompressor().compress
    good = records[0]
    cases = {"cut": held[:-5], "length": wrong(good.replace(b"Content-Length: 1", b"Content-Length: 2", 1)), "digest": wrong(good.replace(b"same", b"sane", 1)),
             "header": wrong(b"HTTP/1.1 200 OK\r\n\r\n"), "noise": b"not an archive", "ok": wrong(good), "empty": b""}
    rows = warc.read_archives(spark.createDataFrame(list(cases.items()), "path string, content binary")).collect()
    errors = {r.path: r.error for r in rows if r.error}
    assert set(errors) == {"cut", "length", "digest", "header", "noise"}
    assert [bytes(r.payload) for r in rows if r.path == "ok"] == [f"<p>{'same words ' * 9}0</p>".encode()]
    assert sum(r.path == "cut" and r.error is None for r in rows) == 399


def test_bad_header_lines():
    for held in (b"WARC/1.1\r\nno colon\r\n\r\n\r\n\r\n", b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.parse(held)


def test_folders_of_object_stores(spark):
    store, root = warc.store_of("s3a://archives/pages?region=eu-west-1")
    assert (store.type_name, root) == ("s3", "archives/pages")
    with pytest.raises(ValueError):
        warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), "unknown://archives/pages", "2024-01-01T00:00:00Z")

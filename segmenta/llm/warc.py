"""WARC archives compressed with Zstandard: one frame per record, dictionary in front.

An archive may open with a skippable frame that holds the dictionary for all
others.  Records with equal payloads are stored once; the others refer to it.
"""
from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.staging import staged
from segmenta.session import work_path

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
ARCHIVE_BYTES = 32 << 20  # uncompressed records after which the next archive begins
TRAINING_RECORDS, DICTIONARY_BYTES = 200, 32_768
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the full length, without the payload."""
    target = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """An archive of these records, with a dictionary if they are enough to train one."""
    import zstandard

    trained = None
    try:
        if len(records) > 10:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:65_536] for r in records[:TRAINING_RECORDS]])
    except zstandard.ZstdError:  # too little or too uniform text to learn from
        trained = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
    front = b"" if trained is None else struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes()
    return front + b"".join(map(compressor.compress, records))


def frames(held: bytes) -> Iterator[tuple[int, bytes]]:
    """Position and content of every record frame; skippable frames other than the dictionary are passed over."""
    import zstandard

    view, at, decoder = memoryview(held), 0, zstandard.ZstdDecompressor()
    while at < len(held):
        if at + 8 > len(held):
            raise ValueError(f"archive ends inside a frame header at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(held):
                raise ValueError(f"archive ends inside the skippable frame at byte {at}")
            if magic == DICTIONARY_FRAME and at == 0:
                known = bytes(view[8:8 + size])
                if known[:4] == struct.pack("<I", ZSTD_FRAME):
                    known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
            at += 8 + size
            continue
        start, parts, frame = at, [], decoder.decompressobj()
        while not frame.eof:
            if at >= len(held):
                raise ValueError(f"archive ends inside the frame at byte {start}")
            piece = view[at:at + 65_536]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise ValueError(f"broken frame at byte {start}: {error}") from error
            at += len(piece)
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def parse(content: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields (lower-case names), HTTP header and payload of one record; ValueError if it is not valid."""
    head, found, rest = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"bad header line {line!r}")
        fields[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing header {sorted(missing)[0]}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length {fields['content-length']} does not fit a block of {len(rest) - 4} bytes")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    if fields["warc-type"] == "response" and fields.get("warc-payload-digest", "").startswith("sha1:") \
            and fields["warc-payload-digest"][5:] != payload_digest(payload):
        raise ValueError("the payload does not have the stated digest")
    return fields, http, payload


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there.  Spark calls S3 s3a or s3n."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns one row per archive.

    Of equal payloads the largest page_id is stored as response, all others as
    revisits of it; null counts as empty.  The same pages always give the same
    archives, each moved into place when complete, so a task that runs again
    replaces its own files.  ``folder`` must be storage that all executors share
    and ``pyarrow.fs`` can reach; any other fails before work begins.
    """
    store_of(folder)
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), digest.alias("digest"))
    repeated = staged(pages.select("page_id", digest.alias("digest")).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept_id"), "warc-repeated")
    size = pages.agg(F.sum(F.octet_length("html").cast("bigint"))).first()[0] or 0
    parts = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / ARCHIVE_BYTES))
    dealt = (own.join(repeated, "digest", "left")
             .select("page_id", "url", "html", F.when(F.col("page_id") != F.col("kept_id"), F.col("kept_id")).alias("refers_to"))
             .repartition(parts, "page_id", F.xxhash64("url")).sortWithinPartitions("page_id", "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyspark import TaskContext

        store, root = store_of(folder)
        store.create_dir(root)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            name = f"pages-{part:06d}-{number:04d}.warc.zst"
            draft = f"{root}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(archive(held))
            store.move(draft, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [len(held)]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                held.append(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    return staged(dealt.mapInArrow(write, "archive string, records bigint"), "warc-archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of ``archives`` (path, content), as Spark's ``binaryFile`` source gives them.

    Returns ``path, position, headers, payload_bytes, payload_digest, payload``
    and ``error``.  A record with a bad header, length or digest has an error and
    no values; after a broken frame the rest of that archive is one such row.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("path", pa.string()), ("position", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())]

        def rows(path: str, held: bytes) -> Iterator[tuple]:
            position = 0
            try:
                for position, content in frames(held):
                    try:
                        headers, http, payload = parse(content)
                        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
                        full = int(length[1]) if length and headers["warc-type"] == "revisit" else len(payload)
                        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload)
                        yield path, position, list(headers.items()), full, stated, payload if with_payload else None, None
                    except ValueError as error:
                        yield path, position, None, None, None, None, str(error)
            except ValueError as error:
                yield path, position, None, None, None, None, str(error)

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*found), fields)], names=[n for n, _ in fields])

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found, size = [], 0
                for row in rows(path.as_py(), content.as_py() or b""):
                    found.append(row)
                    size += len(row[5] or b"") + 500
                    if size > 8 << 20:
                        yield packed(found)
                        found, size = [], 0
                if found:
                    yield packed(found)

    return archives.select("path", "content").mapInArrow(
        read, "path string, position bigint, headers map<string,string>, payload_bytes bigint, payload_digest string, payload binary, error string")


def archived_pages(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives, read them back, and return what each record says.

    ``page_id, payload_bytes, payload_digest, record_type`` and ``refers_to``; a
    record that cannot be read fails the job.
    """
    spark = pages.sparkSession
    folder = work_path(spark, "warc")
    if not write_archives(pages, folder, date).count():
        return spark.createDataFrame([], "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    page = lambda name: F.regexp_extract(F.col("headers")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    kind = F.when(F.col("error").isNotNull(), F.raise_error(F.concat("path", F.lit(": "), "error")).cast("string")).otherwise(F.col("headers")["warc-type"])
    return read_archives(archives, with_payload=False).select(
        page("warc-record-id").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"), page("warc-refers-to").alias("refers_to"))

import csv
import datetime as dt
import io

import pytest
from segmenta.sources import delivered_csv
from segmenta.sources.exports import csv_export, csv_read
from segmenta.streaming.silver_stream import read_silver, start_silver_stream

HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,"
          "Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,"
          "Sales,Quantity,Discount,Profit")

# Invented delivery lines for the test: quoting, empty fields, a cut-off
# line, an unclosed quote and a non-ASCII city.
LINES = [
    '1,O-1,1/2/2019,1/5/2019,First Class,C-1,Ann Bee,Consumer,Land,Café,St,01234,West,P-1,'
    'Furniture,Chairs,"Chair, ""big"" 13""",42.75,2,0.2,-0.98',
    '2,,2019-01-03,,Same Day,C-2,,Corporate,Land,Town ,St,00001,East,P-2,Tech,Phones,Phone,n/a,1,0,1.5',
    '3,O-3,1/4/2019,1/6/2019,Standard Class,C-1,Ann Bee,Consumer,Land',
    '4,O-4,1/4/2019,1/6/2019,"Standard Class,C-1,Ann Bee,Consumer,Land,x,x,x,x,x,x,x,x,1,1,0,1',
]


def files_frame(spark, specs):
    rows = [(fid, f"inbound/{fid}.csv", dt.datetime(2024, 1, fid), enc, data) for fid, enc, data in specs]
    return spark.createDataFrame(rows, "file_id bigint, path string, arrived_at timestamp, "
                                       "encoding string, content binary")


def utf8_file(lines, header=HEADER, bom=False, crlf=False):
    end = "\r\n" if crlf else "\n"
    text = end.join([header] + lines) + end
    return (("﻿" if bom else "") + text).encode("utf-8")


def expected_rows(data: bytes, encoding: str):
    text = data.decode(encoding).lstrip("﻿")
    lines = [l.rstrip("\r") for l in text.split("\n") if l != ""]
    header = [h.replace(" ", "_").replace("-", "_").lower() for h in next(csv.reader([lines[0]]))]
    out = []
    for i, line in enumerate(lines[1:], 1):
        fields = next(csv.reader([line])) if line.count('"') % 2 == 0 else None
        if fields is not None and len(fields) == len(header):
            out.append((i, dict(zip(header, [f if f != "" else None for f in fields]))))
    return out


def test_delivery_check_counts_by_hand(spark):
    from segmenta.operators.quality import delivery_check
    repaired = LINES[0].replace("1/5/2019", "soon").replace("1,O-1", "9,O-9", 1)
    specs = [(3, "UTF-8", utf8_file(LINES)), (2, "ISO-8859-1", utf8_file(LINES[1:2])), (5, "UTF-8", utf8_file(LINES)),
             (4, "UTF-8", utf8_file([repaired, repaired, LINES[0].replace(",C-1,", ",,")])), (6, "UTF-8", b""), (7, "UTF-8", utf8_file([])), (8, "UTF-8", b"")]
    got = sorted(tuple(r) for r in delivery_check(files_frame(spark, specs)).collect())
    # file, first with its bytes, lines, bad, no customer, bad dates, bad amounts, seen before
    assert got == [(2, 2, 1, 0, 0, 0, 1, 0), (3, 3, 4, 2, 0, 0, 1, 1), (4, 4, 3, 0, 1, 2, 0, 1), (5, 3, 4, 2, 0, 0, 1, 2),
                   (6, 6, 0, 0, 0, 0, 0, 0), (7, 7, 0, 0, 0, 0, 0, 0), (8, 6, 0, 0, 0, 0, 0, 0)]


def test_header_collision_fails(spark):
    files = files_frame(spark, [(1, "UTF-8", b"Row ID,Row-ID\n1,2\n")])
    with pytest.raises(ValueError):
        delivered_csv.check_header_names(files)


def test_latin1_scan_keeps_bytes(spark):
    files = files_frame(spark, [(1, "UTF-8", utf8_file(LINES[:1], bom=True))])
    row = delivered_csv.scan_latin1(files).first()
    assert row["row_id"] is None and row["bom_row_id"] == "1"
    assert row["city"] == "CafÃ©"


def test_utf8_scan_replaces_invalid_bytes(spark):
    data = (HEADER + "\n" + LINES[0].replace("Café", "Caf\udce9") + "\n").encode("utf-8", "surrogateescape")
    row = delivered_csv.scan_utf8(files_frame(spark, [(1, "ISO-8859-1", data)])).first()
    assert row["city"] == "Caf�"


def test_header_names(spark):
    files = files_frame(spark, [(1, "UTF-8", utf8_file(LINES[:1])), (2, "UTF-8", utf8_file(LINES[:1]))])
    got = {r["original"]: (r["normalised"], r["files"]) for r in delivered_csv.header_names(files).collect()}
    assert got["Sub-Category"] == ("sub-category", 2) and got["Row ID"] == ("row_id", 2)


def test_csv_export_round_trip(spark, scratch):
    rows = [(1, "a,b", 'say "hi"', "", "00012", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 1.25, None),
            (2, None, "Zoë", None, "00000", dt.datetime(2024, 1, 2), -0.1, 3),
            (3, "Corporate ", "  padded", " ", "0", dt.datetime(2024, 1, 2), 0.0, 0)]
    df = spark.createDataFrame(rows, "id bigint, t string, u string, e string, z string, "
                                     "ts timestamp_ntz, d double, c int")
    back = csv_read(spark, csv_export(df, f"{scratch}/out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_silver_stream_matches_batch_and_restart(spark, scratch, data_dir):
    from segmenta.operators.rfm import rfm
    sales = spark.read.parquet(f"{data_dir}/sf0.001/order_rows.parquet")
    parts = sales.randomSplit([0.5, 0.3, 0.2], seed=7)
    table, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"
    for p in parts:  # rows arrive in three deliveries, the job restarts after each
        p.coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        q = start_silver_stream(spark, f"{scratch}/rows", table, ckpt, files_per_trigger=1)
        q.awaitTermination()
    got = sorted(tuple(r) for r in read_silver(spark, table).collect())
    want = sorted(tuple(r) for r in rfm(sales).collect())
    assert got == want


def test_silver_stream_rewrites_only_touched_buckets(spark, scratch):
    """Made-up customers: a small batch leaves other buckets' files alone, and a replayed batch changes nothing."""
    import glob
    import shutil

    columns = "customer_id string, order_id string, order_date string, sales string"
    table, ckpt = f"{scratch}/silver", f"{scratch}/ckpt"

    def deliver(rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        start_silver_stream(spark, f"{scratch}/rows", table, ckpt, buckets=8).awaitTermination()
        return set(glob.glob(f"{table}/rows/*/*/*.parquet"))

    first = deliver([(f"c{i}", "o", "2024-12-31", "1.5") for i in range(200)])
    second = deliver([("c7", "o2", "2025-01-01", "2")])
    assert len(first) == 8 and len(second - first) == 1 and first <= second
    third = deliver([("c7", None, None, "n/a"), ("c7", "o3", "2024-01-01", "1")])
    assert len(third) == 9  # the slot that was not current is written again
    want = sorted([(f"c{i}", 1, 1, 1.5) for i in range(200) if i != 7] + [("c7", 0, 3, 4.5)])
    assert sorted(tuple(r) for r in read_silver(spark, table).collect()) == want
    stopped = shutil.copytree(ckpt, f"{scratch}/stopped", ignore=lambda folder, names: [  # just before the batch was noted
        n for n in names if folder.endswith("commits") and n in ("2", ".2.crc")])
    start_silver_stream(spark, f"{scratch}/rows", table, stopped, buckets=8).awaitTermination()
    assert sorted(tuple(r) for r in read_silver(spark, table).collect()) == want


def test_exports_are_cut_into_files_that_one_task_can_read(spark, scratch):
    rows = spark.range(1000).coalesce(1)
    path = csv_export(rows, f"{scratch}/out", file_rows=300)
    back = csv_read(spark, path, rows.schema)
    assert len(back.inputFiles()) == 4
    assert sorted(r.id for r in back.collect()) == list(range(1000))

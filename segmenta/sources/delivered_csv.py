"""Delivered CSV files -> typed rows, with JVM-side parsing only.

Each delivery is one row (file_id, path, encoding, content bytes).  A file
is decoded, split into lines, and every line is tokenised with a regular
expression that understands quoted fields and doubled quotes.  Fields are
mapped to columns by the file's own header, so files with extra or missing
columns line up by name.  Lines whose field count differs from their
header (cut off, or with an unclosed quote) are quarantined with their
file_id and line_no.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or plain text
# without commas or quotes.  Possessive quantifiers keep long fields from
# deep regex backtracking.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
LINE = rf"^{FIELD}(?:,{FIELD})*+$"
FIELDS = rf",({FIELD})"  # applied to the line with a comma in front

BOM = "﻿"
LATIN1_BOM = "ï»¿"

# Bronze columns and their types; every other column stays text.
BRONZE_COLUMNS = [
    ("row_id", "bigint"), ("order_id", "string"), ("order_date", "string"),
    ("ship_date", "string"), ("ship_mode", "string"), ("customer_id", "string"),
    ("customer_name", "string"), ("segment", "string"), ("country", "string"),
    ("city", "string"), ("state", "string"), ("postal_code", "string"),
    ("region", "string"), ("product_id", "string"), ("category", "string"),
    ("sub_category", "string"), ("product_name", "string"), ("sales", "string"),
    ("quantity", "bigint"), ("discount", "double"), ("profit", "double"),
    ("promo_code", "string"),
]


def bronze_name(c: Column) -> Column:
    """Header name -> bronze column: spaces and hyphens become _, then lower case."""
    return F.lower(F.regexp_replace(c, "[ -]", "_"))


def table_name(c: Column) -> Column:
    """Header name -> catalog column: each space becomes _, then lower case."""
    return F.lower(F.regexp_replace(c, " ", "_"))


def decode(files: DataFrame, mode: str = "declared") -> DataFrame:
    """Add ``text``: the file decoded by its declared encoding, as UTF-8, or as Latin-1.

    ``declared`` and ``utf8`` drop a leading byte-order mark; ``latin1``
    keeps every byte as one character, the mark included.
    """
    utf8 = F.make_valid_utf8(F.col("content").cast("string"))
    latin1 = F.decode(F.col("content"), "ISO-8859-1")
    if mode == "utf8":
        text = utf8
    elif mode == "latin1":
        text = latin1
    else:
        text = F.when(F.upper(F.col("encoding")).isin("ISO-8859-1", "LATIN-1", "LATIN1"), latin1) \
            .otherwise(utf8)
    if mode != "latin1":
        text = F.regexp_replace(text, "^" + BOM, "")
    return files.withColumn("text", text)


def _lines(text: Column) -> Column:
    lines = F.split(text, "\r?\n")
    # a final line end does not start another line
    return F.when(F.element_at(lines, -1) == F.lit(""),
                  F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0)))).otherwise(lines)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return (F.when(field == F.lit(""), F.lit(None).cast("string"))
            .when(quoted, F.regexp_replace(inner, '""', '"'))
            .otherwise(field))


def tokenise(line: Column) -> Column:
    """Array of field texts (quotes removed, empty -> null); null if the line is malformed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELDS), 1)
    return F.when(line.rlike(LINE), F.transform(raw, _unquote))


def split_files(files: DataFrame, mode: str = "declared",
                name_rule=bronze_name) -> DataFrame:
    """One row per data line: file_id, line_no (from 1), header names, fields (or null)."""
    decoded = decode(files, mode)
    lined = decoded.select("file_id", _lines(F.col("text")).alias("_lines"))
    with_header = lined.select(
        "file_id",
        F.transform(tokenise(F.element_at("_lines", 1)), name_rule).alias("header"),
        F.slice("_lines", 2, 1 << 30).alias("_data"))
    return with_header.select(
        "file_id", "header",
        F.posexplode("_data").alias("_pos", "_line")).select(
        "file_id", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "header",
        F.col("_line").alias("line"), tokenise(F.col("_line")).alias("fields"))


def good_lines(fields: Column) -> Column:
    return F.coalesce(fields.isNotNull() & (F.size(fields) == F.size("header")), F.lit(False))


def columns_from(lines: DataFrame, columns=BRONZE_COLUMNS, extra: list[str] = (), keep: list = ()) -> DataFrame:
    """Pick each named column from the fields by its header position; absent -> null."""
    out = [F.col("file_id"), F.col("line_no")]
    for name, dtype in list(columns) + [(e, "string") for e in extra]:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
        out.append(value.try_cast(dtype).alias(name) if dtype != "string" else value.alias(name))
    return lines.select(*out, *keep)


def check_header_names(files: DataFrame, mode: str = "declared", rule=bronze_name) -> None:
    """Fail when two different header names of one file normalise to the same name.

    Only the first line of each file is decoded.
    """
    first = F.substring_index(F.col("content").cast("string"), "\n", 1).cast("binary")
    decoded = decode(files.withColumn("content", first), mode)
    names = (decoded.select("file_id", F.explode(F.transform(
        tokenise(F.element_at(_lines(F.col("text")), 1)), lambda c: F.struct(
            c.alias("original"), rule(c).alias("normalised")))).alias("h"))
        .select("file_id", "h.*"))
    clash = (names.groupBy("file_id", "normalised")
             .agg(F.count_distinct("original").alias("n")).where(F.col("n") > 1).limit(1).collect())
    if clash:
        raise ValueError(f"header names collide after normalising: {clash[0]['normalised']!r} "
                         f"in file {clash[0]['file_id']}")


def parse_deliveries(files: DataFrame, mode: str = "declared") -> DataFrame:
    """Every data line with its typed columns, or with its text in ``line`` and ``quarantined`` set.

    Quarantined are the lines whose field count differs from their header.
    """
    lines = split_files(files, mode).withColumn("quarantined", ~good_lines(F.col("fields")))
    lines = lines.withColumn("fields", F.when(~F.col("quarantined"), F.col("fields")))
    return columns_from(lines, keep=[F.when(F.col("quarantined"), F.col("line")).alias("line"), "quarantined"])


def write_deliveries(files: DataFrame, table: str, quarantine: str) -> None:
    """Parse the files once and write good and quarantined lines as partitions of ``table``, replacing it whole.

    The quarantined lines also become the table ``quarantine``.  Nothing is
    replaced when header names collide after normalising.
    """
    check_header_names(files)
    parsed = parse_deliveries(files)
    parsed.write.mode("overwrite").partitionBy("quarantined").parquet(table)
    bad = files.sparkSession.read.schema(parsed.schema).parquet(table).where("quarantined")
    bad.select("file_id", "line_no", "line").write.mode("overwrite").parquet(quarantine)


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The good lines of a table that :func:`write_deliveries` wrote."""
    columns = ", ".join(f"{name} {kind}" for name, kind in [("file_id", "bigint"), ("line_no", "bigint"), *BRONZE_COLUMNS])
    rows = spark.read.schema(f"{columns}, quarantined boolean").parquet(table)
    return rows.where("not quarantined").drop("quarantined")


def header_names(files: DataFrame) -> DataFrame:
    """(original, normalised, files): each header name and how many files carry it."""
    check_header_names(files, "declared", table_name)
    decoded = decode(files, "declared")
    names = decoded.select("file_id", F.explode(F.array_distinct(
        tokenise(F.element_at(_lines(F.col("text")), 1)))).alias("original"))
    return (names.groupBy("original")
            .agg(F.count_distinct("file_id").alias("files"))
            .select("original", table_name(F.col("original")).alias("normalised"), "files"))


def scan_utf8(files: DataFrame) -> DataFrame:
    """Every file read as UTF-8 (invalid bytes -> U+FFFD), header names normalised."""
    lines = split_files(files, "utf8")
    return columns_from(lines.where(good_lines(F.col("fields"))))


def scan_latin1(files: DataFrame) -> DataFrame:
    """Every byte one ISO-8859-1 character.  A UTF-8 byte-order mark stays in the
    first header name, so that file's first column lands in ``bom_row_id``."""
    lines = split_files(files, "latin1")
    bom_name = LATIN1_BOM + "row_id"
    return columns_from(lines.where(good_lines(F.col("fields"))), extra=[bom_name]) \
        .withColumnRenamed(bom_name, "bom_row_id")

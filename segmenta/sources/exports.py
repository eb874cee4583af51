"""Headered CSV exports that read back unchanged.

Null is written as an empty field and empty text as a quoted empty field,
quotes inside text are doubled, blanks around text are kept, and
timestamps keep microseconds.  The
export is a folder of part files written by the executors.  Values may hold line
breaks, so a part file cannot be split when it is read; files are kept small instead.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
    # The CSV writer trims blanks around values unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


NULL_MARKER = "\u0000null\u0000"
FILE_ROWS = 250_000  # most rows of a part file
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def csv_export(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> str:
    """Write ``df`` as a headered CSV folder at ``path``, replacing it whole."""
    conf = df.sparkSession.conf
    given = conf.get(SHUFFLE_PARTS, None)
    if given is None:
        # Joins before the write are dealt out finely; Spark puts small parts together by their size.
        conf.set(SHUFFLE_PARTS, max(2000, int(conf.get("spark.sql.shuffle.partitions"))))
    try:
        df.write.mode("overwrite").options(**OPTIONS, maxRecordsPerFile=file_rows).csv(path)
    finally:
        if given is None:
            conf.unset(SHUFFLE_PARTS)
    return path


def csv_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its schema (text stays text, leading zeros kept)."""
    read_options = dict(OPTIONS)
    # The parser turns an unquoted empty field into ``nullValue`` and a quoted
    # one into ``emptyValue``; a marker that never occurs in data keeps the
    # two apart (the marker is then read as null).
    read_options["nullValue"] = NULL_MARKER
    read_options["emptyValue"] = ""
    return spark.read.options(**read_options).schema(schema).csv(path)

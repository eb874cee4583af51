"""Token counts with a cache keyed by content and tokenizer.

Counts are stored under the SHA-256 of a text and that of the tokenizer.  A run
looks up its texts, encodes each distinct one that is missing once, and appends
the new counts to the cache.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.staging import staged

CACHE = "tokenizer string, digest binary, n_tokens bigint"
SLICE_TEXTS = 256  # texts whose tokens are held at once


def _counter(kind: str, held: bytes):
    """A function from texts to token counts, as the library gives them by default."""
    if kind == "sentencepiece":
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=held)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers
    model = tokenizers.Tokenizer.from_str(held.decode())
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e.ids) for e in model.encode_batch(texts, add_special_tokens=False)]


def _content() -> Column:
    """The text as it is encoded: null as empty.  Nothing else is changed, since that could change a count."""
    return F.coalesce("text", F.lit(""))


def _tokenizer(path: str) -> tuple[str, bytes]:
    """The library that reads the tokenizer file at ``path``, and the file's bytes."""
    with open(path, "rb") as file:
        return "sentencepiece" if path.endswith(".model") else "tokenizers", file.read()


def _counts(count, column: pa.Array) -> pa.Array:
    """Tokens of each text of ``column``."""
    return pa.array([n for at in range(0, len(column), SLICE_TEXTS) for n in count(column[at:at + SLICE_TEXTS].to_pylist())], pa.int64())


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``, as ``count_tokens`` gives them, without a cache or a shuffle."""
    kind, model = _tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(kind, shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _counts(count, batch.column("text"))], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", _content().alias("text")).mapInArrow(measure, "doc_id bigint, n_tokens bigint")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (doc_id, text).

    ``tokenizer_path`` is a ``.model`` file (sentencepiece) or a ``.json`` file
    (tokenizers) that the driver can read; its bytes go to the tasks.  No begin,
    end or added special tokens are counted, and nothing is cut off.
    ``cache_path`` is a folder that this function creates and appends to.  Null
    and empty texts have 0 bytes; repeated rows are each returned.
    """
    spark = docs.sparkSession
    kind, model = _tokenizer(tokenizer_path)
    name = f"{hashlib.sha256(model).hexdigest()}-{kind}-{version(kind)}"
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == name)

    texts = docs.select("doc_id", _content().alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = staged(texts.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "token-digests")
    wanted = staged(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(stored(), "digest", "left_anti"), "token-misses")
    other = staged(rows.select("digest", "doc_id").join(wanted.withColumn("missing", F.lit(True)), "digest", "left")
                   .where("missing is null or not doc_id <=> first_id").select("digest", "doc_id"), "token-known")
    n_wanted, n_other = wanted.count(), other.count()
    if n_wanted:
        # Pick the rows to encode by the shorter of two lists: those wanted, or all others.  Both grow
        # with the corpus, so they are never broadcast; dealing the texts also spreads long ones.
        listed, how = (wanted.withColumnRenamed("first_id", "doc_id"), "left_semi") if n_wanted < n_other else (other, "left_anti")
        chosen = texts.alias("t").join(listed.hint("merge").alias("l"), (F.col("t.digest") == F.col("l.digest")) & F.col("t.doc_id").eqNullSafe(F.col("l.doc_id")), how)
        shared = spark.sparkContext.broadcast(model)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = _counter(kind, shared.value)
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column("digest"), _counts(count, batch.column("text"))], names=["digest", "n_tokens"])

        new = chosen.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens bigint").dropDuplicates(["digest"])
        new.select(F.lit(name).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same text
    return rows.join(staged(counts, "token-counts"), "digest").select("doc_id", "n_bytes", "n_tokens")

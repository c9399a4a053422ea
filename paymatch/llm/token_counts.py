"""Token counts of documents, kept in a cache of content digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.errors import AnalysisException

from paymatch.llm.encoding import counter, tokenizer_version


def content_digest(text: Column, ignores_spaces: bool) -> Column:
    """128-bit digest of the normalised text.

    For a tokenizer that ignores spaces between words, runs of spaces count as one and
    outer spaces as none; for others the text stays as it is.
    """
    if ignores_spaces:
        text = F.trim(F.regexp_replace(text, " {2,}", " "))
    return F.unhex(F.md5(text.cast("binary")))


def _read_cache(docs: DataFrame, cache: str, version: str) -> DataFrame:
    schema = "digest binary, version string, n_tokens long"
    spark = docs.sparkSession
    try:
        rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.where(F.col("version") == version)


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` to every row of ``docs``.

    Counts are looked up in the Parquet folder ``cache`` by the digests of the normalised
    text and of the tokenizer's file.  Only distinct texts without a stored count are
    encoded, and their counts are added to the cache, in a folder of their own, so that several
    runs may share one cache at a time.  A folder that does not exist is an empty cache; one
    that exists but cannot be read raises.

    A null text counts like the empty one: no token, no byte.  Repeated rows stay, other
    columns pass through unchanged (``n_tokens`` and ``n_bytes`` are replaced).
    """
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    digest = content_digest(content, counter(tokenizer).ignores_spaces)
    digests = docs.select(digest.alias("digest"), content.alias("content"))
    known = _read_cache(docs, cache, version)
    # Copies go before anything is shuffled, so a text with very many makes no large task.
    misses = digests.dropDuplicates(["digest"]).join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer)
        for batch in batches:
            counts = [count(t.as_py()) for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["digest", "version", "n_tokens"])

    misses.mapInArrow(encode, known.schema).write.parquet(f"{cache}/load={uuid.uuid4().hex}")
    # Two loads at once may both store a text: keep one count for each digest.
    counts = _read_cache(docs, cache, version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    key = "__content_digest"
    return (docs.drop("n_tokens", "n_bytes")
            .withColumns({"n_bytes": F.octet_length(content).cast("long"), key: digest})
            .join(counts.withColumnRenamed("digest", key), key).drop(key))

"""A document store that keeps what revised documents have in common once.

Documents are cut where a hash of the bytes just before falls below a
threshold. A change therefore moves only the cuts next to it, and all other
chunks stay equal to those already stored.

Layout under ``out``::

    chunks/        each distinct chunk, once per SHA-256
    documents/     per document its SHA-256, length and chunks in order
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.sinks.writers import append_new_hashes

CHUNKS = "chunk_sha256 string, chunk binary"
CHUNK_LISTS = "pdf_sha256 string, n_bytes bigint, chunks array<string>"

AVG_BYTES = 256

# A cut depends on this many bytes before it, as a power of two.
WINDOW_BITS = 4

# A fixed number per byte value; any well mixed ones do.
BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)


def cuts(data: bytes, avg_bytes: int) -> list[int]:
    """Where the chunks of ``data`` end.

    Chunks have ``avg_bytes`` on average, at least a sixteenth of it (but for
    the last) and at most eight times as many.
    """
    least, most = max(1, avg_bytes // 16), 8 * avg_bytes
    hashes = BYTE_HASHES[np.frombuffer(data, np.uint8)]
    for bits in range(WINDOW_BITS):  # each step doubles the bytes that a hash covers
        width = 1 << bits
        hashes[width:] = hashes[width:] * np.uint64(0x9E3779B97F4A7C15 + 2 * bits) + hashes[:-width]
    # The high bits are the best mixed ones.
    ends = np.flatnonzero((hashes >> np.uint64(32)) * np.uint64(max(1, avg_bytes - least)) < np.uint64(1 << 32)) + 1
    found, start = [], 0
    for end in [*ends.tolist(), len(data)]:
        while end - start > most:
            start += most
            found.append(start)
        if end - start >= least or (end == len(data) and end > start):
            found.append(end)
            start = end
    return found


def chunks_column(content: Column, avg_bytes: int) -> Column:
    """The chunks of a binary column, in order."""

    @F.arrow_udf("array<binary>")
    def cut(contents: pa.Array) -> pa.Array:
        found = []
        for data in contents.to_pylist():
            ends = cuts(data, avg_bytes)
            found.append([data[a:b] for a, b in zip([0, *ends], ends)])
        return pa.array(found, pa.list_(pa.binary()))

    return cut(content)


def store_chunked(spark: SparkSession, documents: DataFrame, out: str, avg_bytes: int = AVG_BYTES) -> None:
    """Add documents (``pdf_sha256, content``, not empty) to the store; those it holds change nothing."""
    cut = documents.select("pdf_sha256", F.length("content").cast("bigint").alias("n_bytes"), chunks_column(F.col("content"), avg_bytes).alias("chunks"))
    chunk = cut.select(F.explode("chunks").alias("chunk")).select(F.sha2("chunk", 256).alias("chunk_sha256"), "chunk")
    # Chunks first: a document is listed only when all of it is stored.
    append_new_hashes(spark, chunk.groupBy("chunk_sha256").agg(F.any_value("chunk").alias("chunk")), f"{out}/chunks", CHUNKS)
    lists = cut.withColumn("chunks", F.transform("chunks", lambda c: F.sha2(c, 256))).dropDuplicates(["pdf_sha256"])
    append_new_hashes(spark, lists, f"{out}/documents", CHUNK_LISTS)


def rebuilt_documents(spark: SparkSession, out: str) -> DataFrame:
    """Every stored document from its chunks: ``pdf_sha256, n_bytes, content``. One that doesn't match its SHA-256 is an error."""
    lists = spark.read.schema(CHUNK_LISTS).parquet(f"{out}/documents")
    chunks = spark.read.schema(CHUNKS).parquet(f"{out}/chunks")
    places = lists.select("pdf_sha256", "n_bytes", F.posexplode("chunks").alias("place", "chunk_sha256"))
    parts = places.join(chunks, "chunk_sha256").groupBy("pdf_sha256", "n_bytes")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("place", F.hex("chunk").alias("chunk")))).alias("parts"))
    content = F.unhex(F.array_join("parts.chunk", ""))
    broken = F.raise_error(F.concat(F.lit("damaged document "), "pdf_sha256")).cast("binary")
    return parts.select("pdf_sha256", "n_bytes", content.alias("content")).select(
        "pdf_sha256", "n_bytes", F.when(F.sha2("content", 256) == F.col("pdf_sha256"), F.col("content")).otherwise(broken).alias("content")
    )


# Executors may not have this package on their path; ship the cutting by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

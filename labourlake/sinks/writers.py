"""Archive tables: current instruments, metadata JSON, page snapshots,
document store and the observations log.

Instruments are stored partitioned by state, year and type; a write
replaces the partitions it touches, in full, and leaves the others. The page
snapshot and document stores are keyed by SHA-256 and only ever receive
hashes they do not hold yet, so a payload shared by many records is stored
once. The observations log only receives observation keys it does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from labourlake.functions.columns import sha256_hex
from labourlake.schemas import ARCHIVE_KEY, INSTRUMENTS, RECORD_FIELDS

PARTITIONS = ["uf", "ano", "tipo"]
# For tables rewritten again and again: years are read from free text, so more
# instruments bring ever more years, and each folder costs time at each rewrite.
FEW_PARTITIONS = ["uf", "tipo"]

PAGE_BODIES = "page_sha256 string, html string"
DOCUMENT_BODIES = "pdf_sha256 string, n_bytes bigint, content binary"
PDF_MAGIC_HEX = "255044462D"  # the bytes '%PDF-'

DOCUMENT_TEXTS = "pdf_sha256 string, n_bytes bigint, kind string, text string, n_streams int, n_blocks int"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def in_key_ranges(instruments: DataFrame, partitions: list[str] = PARTITIONS) -> DataFrame:
    """Instruments in ranges of their archive key, ready to be written by ``partitions``.

    Rows are range-partitioned on the archive key, the partition columns first,
    into the session's shuffle partition count first. Each task then writes a
    contiguous run of keys: a partition folder gets one file unless it
    straddles two ranges, folders are written by all tasks at once even when
    the table is small, and a folder far larger than the rest is cut into
    several ranges, so no task writes a hot folder alone.
    """
    n = max(
        int(instruments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        instruments.sparkSession.sparkContext.defaultParallelism,
    )
    return instruments.repartitionByRange(n, *partitions, *[c for c in ARCHIVE_KEY if c not in partitions])


def write_instruments(instruments: DataFrame, path: str, partitions: list[str] = PARTITIONS) -> None:
    """Write instruments by ``partitions`` (uf, ano and tipo), replacing the partitions they touch."""
    (
        in_key_ranges(instruments, partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read stored instruments with the declared schema: partition values stay text."""
    from labourlake.schemas import INSTRUMENT_COLUMNS

    return spark.read.schema(INSTRUMENTS).parquet(path).select(*INSTRUMENT_COLUMNS)


def metadata_json(instruments: DataFrame) -> DataFrame:
    """Each instrument's 12 metadata fields as one JSON object.

    The keys keep the archive's order, a null link is written as null, text
    is UTF-8 (accents unescaped) and ``coletado_em`` is ISO 8601 with
    microseconds only when they are not zero.
    """
    # As text, a time without zone is the same in every session; its fraction lacks final zeros.
    ts = F.col("coletado_em").cast("timestamp_ntz").cast("string")
    frac = F.rpad(F.substring(ts, 20, 7), 7, "0")
    iso = F.concat(F.translate(F.substring(ts, 1, 19), " ", "T"), F.when(F.length(ts) > 19, frac).otherwise(""))
    fields = [iso.alias(f) if f == "coletado_em" else F.col(f) for f in RECORD_FIELDS]
    return instruments.select(
        *ARCHIVE_KEY, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )


def write_metadata_json(meta: DataFrame, path: str) -> None:
    """Write the JSON objects as JSON Lines text files (one object per line)."""
    meta.select("json").hint("rebalance").write.mode("overwrite").text(path)


def page_references(records: DataFrame) -> DataFrame:
    """``page_sha256, n_records``: how many records each listing page yielded."""
    return records.groupBy("page_sha256").agg(F.count(F.lit(1)).alias("n_records"))


def document_references(obs: DataFrame) -> DataFrame:
    """``pdf_sha256, n_refs``: how many observations stored each document."""
    return obs.filter(F.col("doc_status") == "ok").groupBy("pdf_sha256").agg(F.count(F.lit(1)).alias("n_refs"))


def page_bodies(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Each distinct listing page that yielded records, once per content hash.

    ``pages`` are captured rows with ``html``; ``records`` carry
    ``page_sha256``. The html is de-duplicated by hash map-side before it is
    shuffled.
    """
    bodies = (
        pages.filter(F.col("html").isNotNull())
        .select(sha256_hex(F.encode("html", "UTF-8")).alias("page_sha256"), "html")
        .groupBy("page_sha256")
        .agg(F.any_value("html").alias("html"))
    )
    return bodies.join(page_references(records), "page_sha256", "left_semi")


def stored_responses(blobs: DataFrame) -> DataFrame:
    """Successful, non-empty responses with their hash and size, taken where they are read."""
    ok = F.col("status").isNotNull() & (F.col("status") < 400) & (F.length("content") > 0)
    return blobs.filter(ok).select(
        sha256_hex(F.col("content")).alias("pdf_sha256"), F.length("content").cast("bigint").alias("n_bytes"), "content"
    )


def document_bodies(obs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Each distinct successfully downloaded, non-empty document, once per hash.

    Bodies are hashed at the scan and reduced to one per hash map-side, so a
    placeholder body repeated across many responses moves once per task.
    """
    bodies = stored_responses(blobs).groupBy("pdf_sha256", "n_bytes").agg(F.any_value("content").alias("content"))
    return bodies.join(document_references(obs), "pdf_sha256", "left_semi")


def document_store(obs: DataFrame, blobs: DataFrame) -> DataFrame:
    """:func:`document_bodies` with the number of references to each."""
    return document_bodies(obs, blobs).join(document_references(obs), "pdf_sha256")


def document_forms(obs: DataFrame, blobs: DataFrame) -> DataFrame:
    """What each stored document is, without its bytes: ``pdf_sha256, n_bytes,
    is_pdf, looks_html, n_refs``. Only these few values leave the scan."""
    is_pdf = F.hex(F.substring("content", 1, 5)) == PDF_MAGIC_HEX
    looks_html = F.decode("content", "ISO-8859-1").rlike(r"^[ \t\n\r\f\x0B]*<")
    forms = stored_responses(blobs).select(
        "pdf_sha256", "n_bytes", is_pdf.alias("is_pdf"), F.when(~is_pdf, looks_html).alias("looks_html")
    )
    return forms.distinct().join(document_references(obs), "pdf_sha256")


def append_new_hashes(spark: SparkSession, rows: DataFrame, path: str, schema: str) -> None:
    """Append only rows whose hash, the first column, the store at ``path`` does not hold yet."""
    key = rows.columns[0]
    stored = _read_or_none(spark, path, schema) if _exists(spark, path) else None
    fresh = rows if stored is None else rows.join(stored.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(path)


def append_new_texts(spark: SparkSession, store_rows: DataFrame, path: str) -> None:
    """Append the text of documents the text table at ``path`` does not hold.

    Documents already stored are removed before their text is read, so each
    document is read once over all ingests; the store rows arrive grouped by
    hash, and the anti join keeps that partitioning.
    """
    from labourlake.operators.texts import document_texts

    stored = _read_or_none(spark, path, DOCUMENT_TEXTS) if _exists(spark, path) else None
    fresh = store_rows if stored is None else store_rows.join(stored.select("pdf_sha256"), "pdf_sha256", "left_anti")
    document_texts(fresh.select("pdf_sha256", "n_bytes", "content")).write.mode("append").parquet(path)

"""Read the captured tables under declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.schemas import LISTING_PAGES, PAGE_KEY, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One captured table, read with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def _quarantine_reason() -> Column:
    """Why a listing row cannot be used, or null; the first failed check wins."""
    reason = None
    for c in PAGE_KEY + ["fetched_at"]:
        cond, text = F.col(c).isNull(), f"missing {c}"
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return reason.when(F.col("pagina") < 1, "pagina below 1")


def split_listing_rows(raw: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split raw listing rows into usable pages and a quarantine.

    A row is quarantined, with a ``reason``, when a key part or its capture
    time is missing or its page number is below 1. With ``distinct``, usable
    rows are made distinct by page key: rows sharing a key are copies of one
    capture. Callers that parse pages first pass ``distinct=False`` and
    de-duplicate after parsing, so the parser runs before the shuffle.
    """
    tagged = raw.withColumn("reason", _quarantine_reason())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    if distinct:
        good = good.dropDuplicates(PAGE_KEY)
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def listing_scan(spark: SparkSession, path: str, format: str = "parquet", charset: str | dict[int, str] = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Read captured listing pages in place of live listing requests.

    ``format`` is ``parquet`` or ``json`` for tables of listing rows, or
    ``html`` for a folder of page files laid out as
    ``{run_id}/{uf}/{tipo_codigo}/{pagina}.html``, decoded with ``charset``,
    one for all or one for each run, and stamped with the file's modification
    time. What a page says about its own charset doesn't count. Returns the usable pages
    and the quarantined rows.
    """
    if format == "html":
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.html")
            .load(path)
        )
        charsets = charset if isinstance(charset, dict) else {}
        by_run = [F.when(F.col("run_id").isin([run for run, c in charsets.items() if c == name]), F.decode("content", name)) for name in sorted(set(charsets.values()))]
        html = F.coalesce(*by_run) if by_run else F.decode("content", charset)
        pattern = r"([^/]+)/([^/]+)/([^/]+)/([^/]+)\.html$"
        raw = files.select(
            F.expr(f"try_cast(regexp_extract(path, '{pattern}', 1) as bigint)").alias("run_id"),
            F.nullif(F.regexp_extract("path", pattern, 2), F.lit("")).alias("uf"),
            F.nullif(F.regexp_extract("path", pattern, 3), F.lit("")).alias("tipo_codigo"),
            F.expr(f"try_cast(regexp_extract(path, '{pattern}', 4) as int)").alias("pagina"),
            F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            "content",
        ).select("run_id", "uf", "tipo_codigo", "pagina", "fetched_at", html.alias("html"))
    elif format in ("parquet", "json"):
        raw = spark.read.schema(LISTING_PAGES).format(format).load(path)
    else:
        raise ValueError(f"unknown listing format {format!r}")
    return split_listing_rows(raw)


def listing_pages(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """The usable listing pages of a tables folder."""
    good, _ = split_listing_rows(read_table(spark, root, "listing_pages"), distinct)
    return good

"""Jobs that pair records with their documents and merge the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labourlake.operators import archive, documents
from labourlake.plans.flow import Flow
from labourlake.schemas import ROW_KEY


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Each record's raw link and the absolute URL a fetcher requests."""
    return documents.resolve_links(Flow(spark, root).records).select(*ROW_KEY, "link_pdf", "url")


def document_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Captured document responses indexed by run and URL: size, success, SHA-256."""
    return Flow(spark, root).checksums


def attach_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each record with its document outcome, hash and size."""
    return Flow(spark, root).observations.select(*ROW_KEY, "url", "doc_status", "pdf_sha256", "n_bytes")


def archive_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each record's archive key and path."""
    keyed = archive.archive_keys(Flow(spark, root).records)
    return keyed.select(*ROW_KEY, "safe_id", "ano", "tipo", "archive_path")


def merge_instruments(spark: SparkSession, root: str) -> DataFrame:
    """One current row per archive key: latest metadata, latest successful document."""
    return Flow(spark, root).instruments


def document_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For each record, the document that could be had when its run listed it."""
    flow = Flow(spark, root)
    return documents.document_as_of(documents.resolve_links(flow.records), flow.checksums)


# Reference SQL (DuckDB) for the document index; tests compare it with the job.
DOCUMENT_CHECKSUMS_SQL = """
SELECT DISTINCT run_id, url, status, CAST(octet_length(content) AS BIGINT) AS n_bytes,
       coalesce(status IS NOT NULL AND status < 400 AND octet_length(content) > 0, false) AS ok,
       CASE WHEN status IS NOT NULL AND status < 400 AND octet_length(content) > 0
            THEN sha256(content) END AS pdf_sha256
FROM blobs
"""

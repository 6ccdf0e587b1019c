"""Jobs that write the archive and read it back.

Output goes to a new folder under the cluster's shared folder
(``spark.checkpoint.dir``) for each call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.operators import crawl, difference
from labourlake.operators.archive import OBSERVATION_LOG_COLUMNS
from labourlake.plans import ingest as plan
from labourlake.plans.flow import Flow
from labourlake.plans.layer import build_layer
from labourlake.session import fresh_output
from labourlake.sinks import chunks, writers
from labourlake.sources import archive as legacy
from labourlake.sources.tables import listing_pages, read_table, split_listing_rows


def listing_scan(spark: SparkSession, root: str) -> DataFrame:
    """Captured listing pages under the declared schema; unusable rows are
    written to a quarantine folder with their reason."""
    pages, quarantine = split_listing_rows(read_table(spark, root, "listing_pages"))
    quarantine.write.mode("overwrite").parquet(fresh_output(spark, "listing_quarantine"))
    return pages


def instrument_sink(spark: SparkSession, root: str) -> DataFrame:
    """Current instruments stored by state, year and type and read back."""
    path = fresh_output(spark, "instruments")
    writers.write_instruments(Flow(spark, root).instruments, path)
    return writers.read_instruments(spark, path)


def metadata_json(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's metadata as a JSON object, also written as JSON Lines."""
    meta = writers.metadata_json(Flow(spark, root).instruments)
    path = fresh_output(spark, "metadata_json")
    writers.write_metadata_json(meta, path)
    lines = spark.read.text(path).withColumnRenamed("value", "json")
    key = F.from_json("json", "uf string, ano string, tipo string, id_mediador string")
    return lines.select(key.alias("k"), "json").select(
        "k.uf", "k.ano", "k.tipo", F.replace(F.col("k.id_mediador"), F.lit("/"), F.lit("_")).alias("safe_id"), "json"
    )


def page_snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages that yielded records, stored once per content hash."""
    flow = Flow(spark, root)
    path = fresh_output(spark, "page_snapshots")
    bodies = writers.page_bodies(listing_pages(spark, root, distinct=False), flow.records)
    writers.append_new_hashes(spark, bodies, path, writers.PAGE_BODIES)
    return spark.read.schema(writers.PAGE_BODIES).parquet(path).join(writers.page_references(flow.records), "page_sha256")


def document_sink(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty downloaded documents, stored once per checksum."""
    flow = Flow(spark, root)
    path = fresh_output(spark, "document_store")
    writers.append_new_hashes(spark, writers.document_bodies(flow.observations, flow.blobs), path, writers.DOCUMENT_BODIES)
    stored = spark.read.schema(writers.DOCUMENT_BODIES).parquet(path)
    return stored.join(writers.document_references(flow.observations), "pdf_sha256")


def observations_log(spark: SparkSession, root: str) -> DataFrame:
    """Every record observation appended to a log once, read back."""
    flow = Flow(spark, root)
    path = fresh_output(spark, "observations")
    run_ids = [row[0] for row in flow.pages.select("run_id").distinct().collect()]
    plan.append_to_log(spark, flow.observations, path, run_ids)
    schema = flow.observations.select(*plan.observation_store_columns(flow.observations)).schema
    return spark.read.schema(schema).parquet(path).select(*OBSERVATION_LOG_COLUMNS)


def ingest_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow written as an archive; returns the current instruments."""
    return plan.ingest(spark, Flow(spark, root), fresh_output(spark, "archive"))


def ingest_single_shard(spark: SparkSession, root: str, uf: str = "sc", tipo_codigo: str = "1", max_pages: int | None = None) -> DataFrame:
    """The whole flow over one shard's pages (by default Santa Catarina, conventions)."""
    uf, tipo_codigo = crawl.check_shard_args(uf, tipo_codigo, max_pages)
    pages = crawl.shard_filter(listing_pages(spark, root, distinct=False), uf, tipo_codigo, max_pages)
    return plan.ingest(spark, Flow(spark, root, pages=pages), fresh_output(spark, "archive-shard"))


def ingest_fetch_log_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow over pages resolved from recorded request attempts."""
    pages = crawl.resolve_attempts(read_table(spark, root, "fetch_log")).select(
        "run_id", "uf", "tipo_codigo", "pagina", "fetched_at", "html"
    )
    return plan.ingest(spark, Flow(spark, root, pages=pages), fresh_output(spark, "archive-fetch-log"))


def incremental_run_merge(spark: SparkSession, root: str) -> DataFrame:
    """Runs applied one by one to a stored instruments table."""
    return plan.incremental_run_merge(spark, Flow(spark, root), fresh_output(spark, "archive-incremental"))


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The older folder-per-instrument archive as a table; unreadable folders
    are written to a quarantine folder."""
    folders, quarantine = legacy.archive_scan(read_table(spark, root, "legacy_archive"))
    quarantine.write.mode("overwrite").parquet(fresh_output(spark, "archive_quarantine"))
    return folders


def checksum_audit(spark: SparkSession, root: str) -> DataFrame:
    """The older archive's documents checked against their stored checksums."""
    return legacy.checksum_audit(read_table(spark, root, "legacy_archive"))


def migrate_legacy_archive(spark: SparkSession, root: str) -> DataFrame:
    """The older archive merged with all later runs."""
    folders, quarantine = legacy.archive_scan(read_table(spark, root, "legacy_archive"), bodies=False)
    quarantine.write.mode("overwrite").parquet(fresh_output(spark, "migration_quarantine"))
    return plan.migrate_legacy_archive(folders, Flow(spark, root).observations)


def structured_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Typed instruments with their parties and tax ids, released together with
    tables of their clauses, their wage floors and the unusable instruments."""
    return build_layer(spark, Flow(spark, root), fresh_output(spark, "layer"))


def archive_difference(spark: SparkSession, root: str) -> DataFrame:
    """Where the older archive and the current one differ, key by key."""
    path = fresh_output(spark, "compared")
    folders, _ = legacy.archive_scan(read_table(spark, root, "legacy_archive"), bodies=False)
    difference.store_hash_tree(difference.old_instruments(folders), f"{path}/old")
    current = Flow(spark, root).instruments.withColumnRenamed("pdf_sha256", "document")
    difference.store_hash_tree(current, f"{path}/new")
    return difference.archive_difference(spark, f"{path}/old", f"{path}/new")


def chunked_document_store(spark: SparkSession, root: str) -> DataFrame:
    """All linked and deposited documents, rebuilt from a store that keeps common parts once."""
    flow = Flow(spark, root)
    linked = writers.document_bodies(flow.observations, flow.blobs).select("pdf_sha256", "content")
    deposited = read_table(spark, root, "deposited_documents").filter(F.length("content") > 0)
    path = fresh_output(spark, "chunked")
    chunks.store_chunked(spark, linked.unionByName(deposited.select(F.sha2("content", 256).alias("pdf_sha256"), "content")), path)
    return chunks.rebuilt_documents(spark, path)


# Reference SQL (DuckDB) for jobs whose result SQL can state; tests compare them.
LISTING_SCAN_SQL = """
SELECT DISTINCT run_id, uf, tipo_codigo, pagina, fetched_at, html FROM listing_pages
WHERE run_id IS NOT NULL AND uf IS NOT NULL AND tipo_codigo IS NOT NULL AND pagina IS NOT NULL
  AND fetched_at IS NOT NULL AND pagina >= 1
"""

CHECKSUM_AUDIT_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file, content
  FROM legacy_archive
), g AS (
  SELECT folder,
         any_value(content) FILTER (WHERE file = 'instrumento.pdf') AS pdf,
         any_value(content) FILTER (WHERE file = 'instrumento.sha256') AS h
  FROM f WHERE file IN ('instrumento.pdf', 'instrumento.sha256') GROUP BY folder
), s AS (
  SELECT folder, pdf, lower(regexp_replace(decode(h), '^\\s+|\\s+$', '', 'g')) AS stored, sha256(pdf) AS actual FROM g
)
SELECT folder,
       CASE WHEN pdf IS NOT NULL AND stored IS NOT NULL AND actual = stored THEN 'ok'
            WHEN pdf IS NOT NULL AND stored IS NOT NULL THEN 'corrupt'
            WHEN pdf IS NOT NULL THEN 'missing_hash' ELSE 'orphan_hash' END AS status,
       stored AS stored_sha256, actual AS actual_sha256
FROM s
"""

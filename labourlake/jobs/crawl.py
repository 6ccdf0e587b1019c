"""Jobs over the crawl itself: attempts, pacing, work lists, progress, failures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.operators import crawl, extract, run_sketches
from labourlake.plans.flow import Flow, captured_pages
from labourlake.session import fresh_output
from labourlake.sources.tables import read_table


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Listing request attempts resolved into one page each."""
    return crawl.resolve_attempts(read_table(spark, root, "fetch_log"))


def request_pacing(spark: SparkSession, root: str) -> DataFrame:
    """First listing requests flagged when closer than the 1 s rate limit."""
    return crawl.request_pacing(read_table(spark, root, "fetch_log"))


def shard_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every state and type pair the crawler walks."""
    return crawl.shard_grid(read_table(spark, root, "states"), read_table(spark, root, "instrument_types"))


def _latest_window_end(spark: SparkSession, root: str) -> dt.date:
    """The end of the registration window the latest run asked for."""
    row = read_table(spark, root, "runs").agg(F.max_by("dt_registro_fim", "run_id")).first()
    return dt.datetime.strptime(row[0], "%d/%m/%Y").date()


def listing_requests(spark: SparkSession, root: str) -> DataFrame:
    """The listing work list: each shard's pages up to the deepest page captured
    so far, for the registration window of the latest run."""
    deepest = read_table(spark, root, "listing_pages").agg(F.max("pagina")).first()[0] or 1
    return crawl.listing_requests(shard_grid(spark, root), int(deepest), _latest_window_end(spark, root))


def shard_filter(spark: SparkSession, root: str, uf: str = "sc", tipo_codigo: str = "1", max_pages: int | None = None) -> DataFrame:
    """One shard's listing pages over all runs (by default Santa Catarina, conventions)."""
    uf, tipo_codigo = crawl.check_shard_args(uf, tipo_codigo, max_pages)
    pages = read_table(spark, root, "listing_pages").dropDuplicates(["run_id", "uf", "tipo_codigo", "pagina"])
    return crawl.shard_filter(pages, uf, tipo_codigo, max_pages)


def shard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records saved per run and shard, zero for grid shards that saved nothing."""
    flow = Flow(spark, root)
    runs = read_table(spark, root, "listing_pages").select("run_id")
    return crawl.shard_totals(flow.records, runs, shard_grid(spark, root))


def page_progress(spark: SparkSession, root: str) -> DataFrame:
    """Records per kept page with the shard's running total."""
    flow = Flow(spark, root)
    return crawl.page_progress(extract.pagination_cutoff(flow.parsed, flow.n_shards))


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed pages and failed downloads per run, shard and cause."""
    flow = Flow(spark, root)
    return crawl.failure_report(extract.pagination_cutoff(flow.parsed, flow.n_shards), flow.observations)


def document_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Record observations per run and document outcome."""
    return crawl.document_status_counts(Flow(spark, root).observations)


def shard_stop_pages(spark: SparkSession, root: str) -> DataFrame:
    """Where each run's shard ended and what was captured beyond the end."""
    flow = Flow(spark, root)
    return crawl.shard_stop_pages(extract.with_stops(flow.parsed, flow.n_shards))


def _all_pages_flow(spark: SparkSession, root: str, whole_runs: bool = False) -> Flow:
    return Flow(spark, root, pages=captured_pages(spark, root, whole_runs))


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    """For unfinished shards, the page where the crawl should continue."""
    flow = _all_pages_flow(spark, root)
    return crawl.resume_points(extract.with_stops(flow.parsed, flow.n_shards))


def refetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages to request again: failed captures before the shard's end."""
    return crawl.refetch_pages(_all_pages_flow(spark, root).kept)


def refetch_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document URLs to fetch again."""
    return crawl.refetch_documents(Flow(spark, root).observations)


def layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """How listing pages were matched, per run and state."""
    return crawl.layout_drift(Flow(spark, root).parsed)


def link_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Forms of document links per run."""
    return crawl.link_kinds(Flow(spark, root).records)


def repeated_page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Listing page keys captured more than once."""
    return crawl.repeated_page_captures(read_table(spark, root, "listing_pages"))


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages captured after a higher page of the same shard."""
    pages = read_table(spark, root, "listing_pages").dropDuplicates(["run_id", "uf", "tipo_codigo", "pagina"])
    return crawl.late_pages(pages)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per crawl run."""
    flow = _all_pages_flow(spark, root, whole_runs=True)
    return crawl.run_summary(read_table(spark, root, "runs"), extract.with_stops(flow.parsed, flow.n_shards), flow.observations)


def run_overlap_sketches(spark: SparkSession, root: str) -> DataFrame:
    """About how many instruments any two runs share, from one stored sketch per run."""
    path = fresh_output(spark, "run-sketches")
    run_sketches.run_sketches(_all_pages_flow(spark, root).records).write.parquet(path)
    return run_sketches.shared_instruments(spark.read.parquet(path))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state directly; tests compare them.

RESOLVE_ATTEMPTS_SQL = """
WITH a AS (
  SELECT DISTINCT run_id, uf, tipo_codigo, pagina, attempt, requested_at, status, html
  FROM fetch_log WHERE attempt <= 3
), g AS (
  SELECT run_id, uf, tipo_codigo, pagina,
         min(attempt) FILTER (WHERE status IS NOT NULL AND status < 400) AS ok_attempt,
         max(attempt) AS last_attempt,
         count(*) AS n_attempts
  FROM a GROUP BY run_id, uf, tipo_codigo, pagina
)
SELECT g.run_id, g.uf, g.tipo_codigo, g.pagina, a.requested_at AS fetched_at,
       CASE WHEN g.ok_attempt IS NULL THEN NULL ELSE a.html END AS html,
       g.ok_attempt IS NULL AS failed,
       CAST(coalesce(g.ok_attempt, g.last_attempt) AS INTEGER) AS deciding_attempt,
       CAST(g.n_attempts AS INTEGER) AS n_attempts
FROM g JOIN a ON a.run_id = g.run_id AND a.uf = g.uf AND a.tipo_codigo = g.tipo_codigo
             AND a.pagina = g.pagina AND a.attempt = coalesce(g.ok_attempt, g.last_attempt)
"""

REQUEST_PACING_SQL = """
WITH f AS (
  SELECT DISTINCT run_id, uf, tipo_codigo, pagina, requested_at FROM fetch_log WHERE attempt = 1
), g AS (
  SELECT *, (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (
              PARTITION BY run_id, uf, tipo_codigo ORDER BY pagina))) / 1e6 AS gap_s
  FROM f
)
SELECT run_id, uf, tipo_codigo, pagina, requested_at, gap_s, coalesce(gap_s < 1.0, false) AS too_close FROM g
"""

SHARD_GRID_SQL = """
SELECT s.uf, t.tipo_codigo, t.tipo FROM states s CROSS JOIN instrument_types t
"""

LISTING_REQUESTS_SQL = """
WITH p AS (SELECT coalesce(max(pagina), 1) AS n FROM listing_pages),
     e AS (SELECT arg_max(dt_registro_fim, run_id) AS fim FROM runs),
     g AS (SELECT s.uf, t.tipo_codigo, unnest(generate_series(1, p.n)) AS pagina, e.fim
           FROM states s CROSS JOIN instrument_types t CROSS JOIN p CROSS JOIN e)
SELECT uf, tipo_codigo AS tpInstrumento, CAST(pagina AS INTEGER) AS pagina,
       '01/01/2010' AS dtRegistroIni, fim AS dtRegistroFim,
       'https://www3.mte.gov.br/sistemas/mediador/ConsultarInstColetivo?uf=' || uf
         || '&tpInstrumento=' || tipo_codigo || '&pagina=' || pagina
         || '&dtRegistroIni=01%2F01%2F2010&dtRegistroFim=' || replace(fim, '/', '%2F') AS url
FROM g
"""

SHARD_FILTER_SQL = """
SELECT DISTINCT run_id, uf, tipo_codigo, pagina, fetched_at, html
FROM listing_pages WHERE uf = 'SC' AND tipo_codigo = '1'
"""

REPEATED_PAGE_CAPTURES_SQL = """
SELECT run_id, uf, tipo_codigo, pagina, count(*) AS n_rows
FROM listing_pages GROUP BY run_id, uf, tipo_codigo, pagina HAVING count(*) >= 2
"""

LATE_PAGES_SQL = """
WITH p AS (SELECT DISTINCT run_id, uf, tipo_codigo, pagina, fetched_at FROM listing_pages),
     q AS (SELECT *, min(fetched_at) OVER (PARTITION BY run_id, uf, tipo_codigo ORDER BY pagina DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS higher_min FROM p)
SELECT run_id, uf, tipo_codigo, pagina, fetched_at,
       (epoch_us(fetched_at) - epoch_us(higher_min)) / 1e6 AS lag_s
FROM q WHERE higher_min < fetched_at
"""

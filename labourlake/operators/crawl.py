"""Crawl accounting: request attempts, pacing, work lists, progress and failures.

The registry crawler walks every shard (state x type) page by page, retries
failed listing requests, paces its requests and counts what it saved. Here
those are table-level jobs over captured attempts and pages.

Per-shard summaries are aggregates, which combine map-side, so a large shard
never has to fit in one task. The running-order reports (pacing gaps, running
totals, late pages) are windows over one shard's pages ordered by page
number; a shard is one page sequence, at most a few thousand pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlake.functions.columns import join_small, seconds_between
from labourlake.schemas import PAGE_KEY, SHARD_KEY

DEFAULT_BASE_URL = "https://www3.mte.gov.br/sistemas/mediador/ConsultarInstColetivo"
DEFAULT_START = dt.date(2010, 1, 1)
MAX_ATTEMPTS = 3
VALID_TYPE_CODES = ("1", "2", "3")


def succeeded(status="status"):
    """A response succeeded when its status is known and below 400."""
    s = F.col(status)
    return s.isNotNull() & (s < 400)


def resolve_attempts(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One page per page key: its first success within ``max_attempts``, else a failure.

    Copies of an attempt count once. ``fetched_at`` is the deciding attempt's
    request time: the first success, or the last considered attempt.
    """
    considered = fetch_log.filter(F.col("attempt") <= max_attempts)
    ok_attempt = F.when(succeeded(), F.col("attempt"))
    pages = considered.groupBy(*PAGE_KEY).agg(
        F.min_by(F.struct("html", "requested_at"), ok_attempt).alias("_ok"),
        F.min(ok_attempt).alias("_ok_attempt"),
        F.max("attempt").alias("_last_attempt"),
        F.max_by("requested_at", "attempt").alias("_last_at"),
        F.count_distinct("attempt").cast("int").alias("n_attempts"),
    )
    failed = F.col("_ok_attempt").isNull()
    return pages.select(
        *PAGE_KEY,
        F.when(failed, F.col("_last_at")).otherwise(F.col("_ok.requested_at")).alias("fetched_at"),
        F.when(~failed, F.col("_ok.html")).alias("html"),
        failed.alias("failed"),
        F.coalesce("_ok_attempt", "_last_attempt").cast("int").alias("deciding_attempt"),
        "n_attempts",
    )


def request_pacing(fetch_log: DataFrame, min_gap_s: float = 1.0) -> DataFrame:
    """Flag first attempts that started closer to the previous page's than ``min_gap_s``."""
    firsts = fetch_log.filter(F.col("attempt") == 1).select(*PAGE_KEY, "requested_at").dropDuplicates(PAGE_KEY)
    w = Window.partitionBy(*SHARD_KEY).orderBy("pagina")
    prev = F.lag("requested_at").over(w)
    gap = seconds_between(prev, F.col("requested_at"))
    with_gap = firsts.withColumn("gap_s", gap)
    return with_gap.withColumn("too_close", F.coalesce(F.col("gap_s") < min_gap_s, F.lit(False)))


def shard_grid(states: DataFrame, types: DataFrame) -> DataFrame:
    """Every (state, type) pair the crawler walks: a product of two fixed dimensions."""
    return states.select("uf").crossJoin(F.broadcast(types.select("tipo_codigo", "tipo")))


def listing_requests(
    grid: DataFrame,
    n_pages: int,
    end: dt.date,
    start: dt.date = DEFAULT_START,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """One listing request per shard and page 1..``n_pages``, with its URL."""
    if n_pages < 1:
        raise ValueError("n_pages must be at least 1")
    ini, fim = start.strftime("%d/%m/%Y"), end.strftime("%d/%m/%Y")
    params = [
        ("uf", F.col("uf")),
        ("tpInstrumento", F.col("tpInstrumento")),
        ("pagina", F.col("pagina").cast("string")),
        ("dtRegistroIni", F.col("dtRegistroIni")),
        ("dtRegistroFim", F.col("dtRegistroFim")),
    ]
    query = F.concat_ws("&", *[F.concat(F.lit(f"{k}="), F.url_encode(v)) for k, v in params])
    return (
        grid.select(
            "uf",
            F.col("tipo_codigo").alias("tpInstrumento"),
            F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("pagina"),
            F.lit(ini).alias("dtRegistroIni"),
            F.lit(fim).alias("dtRegistroFim"),
        )
        .withColumn("url", F.concat(F.lit(base_url + "?"), query))
    )


def check_shard_args(uf: str, tipo_codigo: str, max_pages: int | None = None) -> tuple[str, str]:
    """Normalize one shard's arguments; a type code outside 1-3 is an error."""
    if tipo_codigo not in VALID_TYPE_CODES:
        raise ValueError(f"tipo_codigo must be one of {VALID_TYPE_CODES}, got {tipo_codigo!r}")
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    return uf.upper(), tipo_codigo


def shard_filter(pages: DataFrame, uf: str, tipo_codigo: str, max_pages: int | None = None) -> DataFrame:
    """Keep one shard's pages (all runs), optionally only pages up to ``max_pages``."""
    uf, tipo_codigo = check_shard_args(uf, tipo_codigo, max_pages)
    cond = (F.col("uf") == uf) & (F.col("tipo_codigo") == tipo_codigo)
    if max_pages is not None:
        cond = cond & (F.col("pagina") <= max_pages)
    return pages.filter(cond)


def shard_totals(records: DataFrame, run_ids: DataFrame, grid: DataFrame) -> DataFrame:
    """Records saved per run and shard; every grid shard of a present run appears, with 0."""
    counts = records.groupBy(*SHARD_KEY).agg(F.count(F.lit(1)).alias("n"))
    frame = run_ids.select("run_id").distinct().crossJoin(F.broadcast(grid.select("uf", "tipo_codigo")))
    rows = frame.join(counts, SHARD_KEY, "full")
    return rows.select(*SHARD_KEY, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_saved"))


def page_progress(cutoff: DataFrame) -> DataFrame:
    """Records per kept page and the shard's running total, as a crawl log shows."""
    w = Window.partitionBy(*SHARD_KEY).orderBy("pagina").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.when(F.col("failed"), F.lit(0)).otherwise(F.col("n_valid")).cast("int")
    return cutoff.select(*PAGE_KEY, n.alias("n_records")).withColumn(
        "running_total", F.sum("n_records").over(w).cast("bigint")
    )


FAILED_DOC_STATUSES = ["bad_url", "not_captured", "fetch_error", "empty"]


def failure_report(cutoff: DataFrame, obs: DataFrame) -> DataFrame:
    """Failed pages and failed downloads per run, shard and cause."""
    pages = cutoff.filter("failed").groupBy(*SHARD_KEY).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "cause", F.lit("page_failed")
    )
    docs = (
        obs.filter(F.col("doc_status").isin(FAILED_DOC_STATUSES))
        .groupBy(*SHARD_KEY, F.col("doc_status").alias("cause"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pages.unionByName(docs).select(*SHARD_KEY, "cause", "n")


def document_status_counts(obs: DataFrame) -> DataFrame:
    """Observations per run and document outcome, with the bytes of successful ones."""
    return obs.groupBy("run_id", "doc_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("doc_status") == "ok", F.col("n_bytes"))).cast("bigint").alias("n_bytes_ok"),
    )


def shard_stop_pages(staged: DataFrame) -> DataFrame:
    """Where each shard ended and what was captured past that end.

    ``staged`` is parsed pages with their shard's ``stop_pagina``.
    """
    stop = F.col("stop_pagina")
    at_stop = F.when(F.col("pagina") == stop, F.col("listing.matched_by"))
    return staged.groupBy(*SHARD_KEY).agg(
        F.first(stop, ignorenulls=True).alias("stop_pagina"),
        F.max("pagina").alias("last_pagina"),
        F.count(F.when(stop.isNotNull() & (F.col("pagina") > stop), True)).alias("n_after_stop"),
        F.count(F.when(F.col("failed") & (stop.isNull() | (F.col("pagina") < stop)), True)).alias("n_failed_before"),
        F.max(at_stop).alias("_stop_match"),
    ).select(
        *SHARD_KEY,
        "stop_pagina",
        F.col("stop_pagina").isNotNull().alias("closed"),
        "last_pagina",
        "n_after_stop",
        "n_failed_before",
        F.when(F.col("stop_pagina").isNull(), F.lit(None).cast("string"))
        .when(F.col("_stop_match") == "none", "no_table")
        .otherwise("header_only")
        .alias("stop_kind"),
    )


def resume_points(staged: DataFrame) -> DataFrame:
    """For shards that never reached an empty page: the next page to request."""
    per_shard = staged.groupBy(*SHARD_KEY).agg(
        F.max("stop_pagina").alias("_stop"),
        F.max("pagina").alias("_last"),
        F.count(F.when(F.col("failed"), True)).alias("n_failed"),
    )
    return per_shard.filter(F.col("_stop").isNull()).select(
        *SHARD_KEY, (F.col("_last") + 1).cast("int").alias("next_pagina"), "n_failed"
    )


def refetch_pages(kept: DataFrame) -> DataFrame:
    """Kept pages whose capture failed: request them again."""
    return kept.filter("failed").select(*PAGE_KEY, "source")


def refetch_documents(obs: DataFrame) -> DataFrame:
    """Document URLs to fetch again: failed or never captured downloads, per run."""
    return (
        obs.filter(F.col("doc_status").isin("fetch_error", "not_captured"))
        .groupBy("run_id", "url")
        .agg(F.first("doc_status").alias("doc_status"), F.count(F.lit(1)).alias("n_records"))
    )


def layout_drift(parsed: DataFrame) -> DataFrame:
    """Pages per run, state and how the results table was matched."""
    return parsed.groupBy("run_id", "uf", F.col("listing.matched_by").alias("matched_by")).agg(
        F.count(F.lit(1)).alias("n_pages")
    )


def link_kind(link="link_pdf"):
    """The form of a raw document link."""
    c = F.col(link)
    return (
        F.when(c.isNull(), "none")
        .when(c == "", "empty")
        .when(c.startswith("//"), "protocol_relative")
        .when(c.startswith("/"), "root")
        .when(F.lower(c).startswith("http://") | F.lower(c).startswith("https://"), "absolute")
        .otherwise("relative")
    )


def link_kinds(records: DataFrame) -> DataFrame:
    """Records per run and link form."""
    return records.groupBy("run_id", link_kind().alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def repeated_page_captures(raw_pages: DataFrame) -> DataFrame:
    """Page keys captured more than once."""
    return raw_pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)


def late_pages(pages: DataFrame) -> DataFrame:
    """Pages captured after some higher page of the same shard."""
    w = Window.partitionBy(*SHARD_KEY).orderBy(F.col("pagina").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_min = F.min("fetched_at").over(w)
    staged = pages.select(*PAGE_KEY, "fetched_at").withColumn("_higher_min", later_min)
    lag = seconds_between(F.col("_higher_min"), F.col("fetched_at"))
    return staged.filter(F.col("_higher_min") < F.col("fetched_at")).select(*PAGE_KEY, "fetched_at", lag.alias("lag_s"))


def run_summary(runs: DataFrame, staged: DataFrame, obs: DataFrame) -> DataFrame:
    """One line per run: stopped or not, shards, kept pages, failures, records, documents."""
    kept = staged.filter(F.col("stop_pagina").isNull() | (F.col("pagina") < F.col("stop_pagina")))
    shards = staged.groupBy("run_id").agg(F.count_distinct("uf", "tipo_codigo").alias("n_shards"))
    pages = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("failed"), True)).alias("n_failed"),
        F.sum(F.when(~F.col("failed"), F.col("n_valid"))).alias("n_records"),
    )
    docs = obs.groupBy("run_id").agg(F.count(F.when(F.col("doc_status") == "ok", True)).alias("n_docs_ok"))
    out = runs.select("run_id", "started_at", F.col("finished_at").isNull().alias("stopped"))
    for part in (shards, pages, docs):
        out = join_small(out, part, "run_id", "left")
    counts = ["n_shards", "n_pages", "n_failed", "n_records", "n_docs_ok"]
    return out.select(
        "run_id", "started_at", "stopped", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )

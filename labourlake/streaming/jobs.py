"""Streaming jobs over captured tables read as file streams.

Each job starts a query with a checkpoint, runs it until the available
input is consumed (``availableNow``), and returns the final result read back
from its output. The same functions run unchanged on a live stream with a
processing-time trigger. ``max_files`` sets how many new files a micro-batch takes.

Jobs that depend on whole shards keep the parsed pages, by state and type.
A micro-batch parses only its own pages and reads only the folders of the
states and types it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.operators import crawl, documents, extract
from labourlake.plans.flow import Flow, spread_over_cores
from labourlake.schemas import BLOBS, FETCH_LOG, INSTRUMENTS, LISTING_PAGES, PAGE_KEY, SHARD_KEY
from labourlake.session import fresh_output
from labourlake.sinks import writers
from labourlake.sources.tables import read_table
from labourlake.streaming import shards, state

# Files of a micro-batch unless the caller says otherwise.
MAX_FILES = 1000


def read_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int = MAX_FILES) -> DataFrame:
    """A captured table, one parquet file or a folder of them, read as a stream of files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder}/{name}*.parquet")
    )


def run_to_end(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert_latest(spark: SparkSession, out: str, key: list[str], schema) -> DataFrame:
    """Final rows of an update-mode aggregate published batch by batch."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(out)
    cols = [c for c in schema.fieldNames() if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in cols])


# -- live progress: plain stateful aggregations ---------------------------------


def shard_progress_stream(pages: DataFrame) -> DataFrame:
    """Per shard: distinct pages, failed pages and valid rows, before any cutoff."""
    parsed = extract.parse_pages(pages.dropDuplicates(PAGE_KEY), persist=False)
    return parsed.groupBy(*SHARD_KEY).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("failed"), True)).alias("n_failed"),
        F.sum("n_valid").cast("bigint").alias("n_records"),
    )


def error_windows_stream(attempts: DataFrame, minutes: int = 15) -> DataFrame:
    """Attempts and errors per run in fixed windows of request time."""
    distinct = attempts.dropDuplicates(PAGE_KEY + ["attempt"])
    win = F.window(F.col("requested_at"), f"{minutes} minutes")
    agg = distinct.groupBy("run_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count(F.when(~crawl.succeeded(), True)).alias("n_errors")
    )
    return agg.select(
        "run_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        "n_attempts",
        "n_errors",
        (F.col("n_errors") / F.col("n_attempts")).alias("error_rate"),
    )


def _run_update_aggregate(spark: SparkSession, agg: DataFrame, out: str, key: list[str]) -> DataFrame:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out}/rows")

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    return _upsert_latest(spark, f"{out}/rows", key, agg.schema)


def stream_shard_progress(spark: SparkSession, folder: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    pages = read_stream(spark, folder, "listing_pages", LISTING_PAGES, max_files)
    return _run_update_aggregate(spark, shard_progress_stream(pages), out, SHARD_KEY)


def fetch_error_windows(spark: SparkSession, folder: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    attempts = read_stream(spark, folder, "fetch_log", FETCH_LOG, max_files)
    return _run_update_aggregate(spark, error_windows_stream(attempts), out, ["run_id", "window_start"])


def incremental_shard_state(spark: SparkSession, folder: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    """What is saved, what is missing and whether it is complete, per run and
    shard, from a keyed state that never rereads a page."""
    pages = read_stream(spark, folder, "listing_pages", LISTING_PAGES, max_files)
    with state.settings(spark, shards.STATE_STORE):
        return _run_update_aggregate(spark, shards.shard_states(pages), out, SHARD_KEY)


# -- whole-shard results: store, recompute touched groups, publish ----------------


def _touched(batch: DataFrame) -> list[tuple[str, str]]:
    """The states and type codes of a micro-batch: at most 27 states and a few codes."""
    return [tuple(row) for row in batch.select("uf", "tipo_codigo").distinct().collect()]


def stream_pacing_alerts(
    spark: SparkSession, folder: str, out: str, min_gap_s: float = 1.0, max_files: int = MAX_FILES
) -> DataFrame:
    """Listing requests that broke the rate limit, kept exact as attempts arrive in any order."""
    firsts = read_stream(spark, folder, "fetch_log", FETCH_LOG, max_files).filter(F.col("attempt") == 1).drop("html", "status")

    def sink(batch: DataFrame, batch_id: int) -> None:
        groups = batch.select(*SHARD_KEY).distinct()
        stored = state.add_to_groups(spark, batch, f"{out}/store", _touched(batch))
        relevant = stored.join(F.broadcast(groups), SHARD_KEY, "left_semi")
        alerts = crawl.request_pacing(relevant, min_gap_s).filter("too_close").drop("too_close")
        state.publish(alerts, groups, f"{out}/result", batch_id)

    run_to_end(firsts.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return state.current(spark, f"{out}/result", SHARD_KEY, _schema(ALERT_SCHEMA))


ALERT_SCHEMA = "run_id bigint, uf string, tipo_codigo string, pagina int, requested_at timestamp_ntz, gap_s double"


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


class PageGroups:
    """Parsed pages by state and type code, with the flow over the groups that a micro-batch touches."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out
        self.types = writers_types(spark, root)
        self.codes = [row[0] for row in self.types.select("tipo_codigo").collect()]
        # Responses are hashed once per start of the job, not per micro-batch.
        path = fresh_output(spark, "checksums")
        documents.document_checksums(read_table(spark, root, "blobs")).write.parquet(path)
        self.checksums = spark.read.parquet(path)

    def add(self, batch: DataFrame, touched: list[tuple[str, str]], same_label: bool = False) -> Flow:
        """Parse and store the pages of ``batch``; the flow over all pages of the touched groups.

        With ``same_label`` a touched group of an unknown type code brings in
        all others of its state, as they share one label.
        """
        unknown = [(uf, None) for uf, code in touched if same_label and code not in self.codes]
        parsed = extract.with_listings(spread_over_cores(batch))
        stored = state.add_to_groups(self.spark, parsed, f"{self.out}/store", touched + unknown, self.codes)
        return Flow(self.spark, self.root, types=self.types, parsed=stored.dropDuplicates(PAGE_KEY).persist(), checksums=self.checksums)


def _page_stream_job(spark: SparkSession, root: str, out: str, compute, result_schema, max_files: int):
    """Store arriving pages; per batch recompute the touched (uf, type) groups
    over all their runs with ``compute(flow)`` and publish the result."""
    group = ["uf", "tipo_codigo"]
    groups = PageGroups(spark, root, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = _touched(batch)
        flow = groups.add(batch, touched)
        state.publish(compute(flow), spark.createDataFrame(touched, "uf string, tipo_codigo string"), f"{out}/result", batch_id)
        flow.parsed.unpersist()

    pages = read_stream(spark, root, "listing_pages", LISTING_PAGES, max_files)
    run_to_end(pages.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return state.current(spark, f"{out}/result", group, result_schema)


def writers_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instrument_types")


def stream_document_status(spark: SparkSession, root: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    """Document outcome counts per run, final over the whole stream."""
    schema = _schema(
        "uf string, tipo_codigo string, run_id bigint, doc_status string, n bigint, n_bytes_ok bigint"
    )

    def compute(flow: Flow) -> DataFrame:
        return flow.observations.groupBy("uf", "tipo_codigo", "run_id", "doc_status").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("doc_status") == "ok", F.col("n_bytes"))).cast("bigint").alias("n_bytes_ok"),
        )

    per_group = _page_stream_job(spark, root, out, compute, schema, max_files)
    return per_group.groupBy("run_id", "doc_status").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("n_bytes_ok").cast("bigint").alias("n_bytes_ok")
    )


def stream_first_sightings(spark: SparkSession, root: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    """Each archive key's first observation, final over the whole stream."""
    from labourlake.operators.archive import archive_keys, seen_order

    schema = _schema(
        "uf string, tipo_codigo string, ano string, tipo string, safe_id string, run_id bigint, pagina int, "
        "row_idx int, id_mediador string, coletado_em timestamp_ntz"
    )

    def compute(flow: Flow) -> DataFrame:
        keyed = archive_keys(flow.records)
        first = keyed.groupBy("uf", "ano", "tipo", "safe_id").agg(
            F.min_by(F.struct("tipo_codigo", "run_id", "pagina", "row_idx", "id_mediador", "coletado_em"), seen_order()).alias("f")
        )
        return first.select("uf", "f.tipo_codigo", "ano", "tipo", "safe_id", "f.run_id", "f.pagina", "f.row_idx", "f.id_mediador", "f.coletado_em")

    rows = _page_stream_job(spark, root, out, compute, schema, max_files)
    # Unknown type codes share a label, so a key can have a first sighting under each.
    first = F.min_by(F.struct("run_id", "pagina", "row_idx", "id_mediador", "coletado_em"), seen_order())
    return rows.groupBy("uf", "ano", "tipo", "safe_id").agg(first.alias("f")).select("uf", "ano", "tipo", "safe_id", "f.*")


def stream_ingest_archive(spark: SparkSession, root: str, out: str, table: str, max_files: int = MAX_FILES) -> DataFrame:
    """Keep the instruments table current as pages arrive.

    Per micro-batch: parse and store its pages, recompute the instruments of
    the touched (uf, type) groups from their stored records, replace the
    instrument partitions those groups now hold, and clear the partitions
    they held before but no longer do (a late empty page can shorten a shard).
    """
    from labourlake.schemas import INSTRUMENT_COLUMNS

    inst_path = f"{out}/instruments"
    ddl = INSTRUMENTS
    state.partitioned_table(spark, table, inst_path, ddl, writers.FEW_PARTITIONS)
    groups = PageGroups(spark, root, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = _touched(batch)
        flow = groups.add(batch, touched, same_label=True)
        fresh = flow.instruments.persist()
        labels = extract.type_labels(spark.createDataFrame(touched, "uf string, tipo_codigo string"), groups.types)
        labels = labels.select("uf", "tipo").distinct()
        before = spark.table(table).join(F.broadcast(labels), ["uf", "tipo"], "left_semi").select(*writers.FEW_PARTITIONS).distinct()
        after = fresh.select(*writers.FEW_PARTITIONS).distinct()
        stale = [r.asDict() for r in before.join(after, writers.FEW_PARTITIONS, "left_anti").collect()]
        state.replace_partitions(spark, table, writers.in_key_ranges(fresh, writers.FEW_PARTITIONS), stale, writers.FEW_PARTITIONS)
        fresh.unpersist()
        flow.parsed.unpersist()
        spark.sql(f"REFRESH TABLE {table}")

    pages = read_stream(spark, root, "listing_pages", LISTING_PAGES, max_files)
    run_to_end(pages.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).select(*INSTRUMENT_COLUMNS)


# -- document texts: once per new document hash ----------------------------------


def stream_document_texts(spark: SparkSession, folder: str, out: str, max_files: int = MAX_FILES) -> DataFrame:
    """Readable text of every successful, non-empty document body as
    responses arrive, stored once per SHA-256.

    Each micro-batch hashes its bodies where they are read, keeps one body
    per hash, drops hashes the text table already holds and reads only the
    rest, so a body served again (a placeholder, a replayed batch after a
    restart) is never read twice. Returns the text table read back.
    """
    from labourlake.functions.columns import sha256_hex

    responses = read_stream(spark, folder, "blobs", BLOBS, max_files)
    ok = F.col("status").isNotNull() & (F.col("status") < 400) & (F.length("content") > 0)

    def sink(batch: DataFrame, batch_id: int) -> None:
        bodies = (
            batch.filter(ok)
            .select(sha256_hex(F.col("content")).alias("pdf_sha256"), "content")
            .groupBy("pdf_sha256")
            .agg(F.any_value("content").alias("content"))
            .withColumn("n_bytes", F.length("content").cast("bigint"))
        )
        writers.append_new_texts(spark, bodies, f"{out}/texts")

    run_to_end(responses.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    if not writers._exists(spark, f"{out}/texts"):
        return spark.createDataFrame([], writers.DOCUMENT_TEXTS)
    return spark.read.schema(writers.DOCUMENT_TEXTS).parquet(f"{out}/texts")

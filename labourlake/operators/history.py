"""How the archive changes across runs: versions, moves, collisions, vanishings,
and which stored documents are shared, orphaned or suspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlake.functions.columns import join_small
from labourlake.operators.archive import seen_order
from labourlake.schemas import ARCHIVE_KEY

TRACKED_FIELDS = [
    "data_registro",
    "data_assinatura",
    "vigencia_inicio",
    "vigencia_fim",
    "partes",
    "link_pdf",
    "id_mediador",
]


def metadata_changes(obs: DataFrame) -> DataFrame:
    """Field-level differences between a key's consecutive runs.

    Per key and run the run's latest observation is taken; each run is then
    compared with the key's previous run. The window is per key, which holds
    one row per run that saw it.
    """
    per_run = obs.groupBy(*ARCHIVE_KEY, "run_id").agg(
        F.max_by(F.struct(*TRACKED_FIELDS), seen_order()).alias("v")
    )
    w = Window.partitionBy(*ARCHIVE_KEY).orderBy("run_id")
    paired = per_run.withColumns({"prev_run_id": F.lag("run_id").over(w), "p": F.lag("v").over(w)}).filter(
        F.col("prev_run_id").isNotNull()
    )
    diffs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"p.{f}").alias("old_value"),
                F.col(f"v.{f}").alias("new_value"),
                (~F.col(f"p.{f}").eqNullSafe(F.col(f"v.{f}"))).alias("changed"),
            )
            for f in TRACKED_FIELDS
        ]
    )
    return (
        paired.select(*ARCHIVE_KEY, "run_id", "prev_run_id", F.explode(F.filter(diffs, lambda d: d["changed"])).alias("d"))
        .select(*ARCHIVE_KEY, "run_id", "prev_run_id", "d.field", "d.old_value", "d.new_value")
    )


def new_instruments_per_run(obs: DataFrame) -> DataFrame:
    """Per run and shard: distinct keys seen, and those seen for the first time."""
    key_runs = obs.select(*ARCHIVE_KEY, "run_id").distinct()
    first = F.min("run_id").over(Window.partitionBy(*ARCHIVE_KEY))
    flagged = key_runs.withColumn("_new", F.col("run_id") == first)
    return flagged.groupBy("run_id", "uf", "tipo").agg(
        F.count(F.lit(1)).alias("n_seen"), F.count(F.when(F.col("_new"), True)).alias("n_new")
    )


def vanished_instruments(obs: DataFrame, kept: DataFrame, n_shards: int) -> DataFrame:
    """Keys whose last run is older than their shard's latest crawl."""
    latest_run = kept.groupBy("uf", "tipo_codigo").agg(F.max("run_id").alias("shard_latest_run_id"))
    last = obs.groupBy(*ARCHIVE_KEY).agg(
        F.max("run_id").alias("last_run_id"), F.max_by("tipo_codigo", seen_order()).alias("tipo_codigo")
    )
    joined = join_small(last, latest_run, ["uf", "tipo_codigo"], "inner", row_bound=n_shards)
    return joined.filter(F.col("last_run_id") < F.col("shard_latest_run_id")).select(
        *ARCHIVE_KEY, "last_run_id", "shard_latest_run_id"
    )


def id_collisions(obs: DataFrame) -> DataFrame:
    """Archive keys reached from two or more different registry ids."""
    ids = obs.groupBy(*ARCHIVE_KEY).agg(F.array_sort(F.collect_set("id_mediador")).alias("ids"))
    return ids.withColumn("n_ids", F.size("ids").cast("int")).filter(F.col("n_ids") >= 2)


def year_moved_instruments(instruments: DataFrame) -> DataFrame:
    """Registry ids archived under more than one year."""
    order = F.struct("run_id", "pagina", "row_idx")
    grouped = instruments.groupBy("uf", "tipo", "id_mediador").agg(
        F.array_sort(F.collect_set("ano")).alias("years"), F.max_by("ano", order).alias("latest_ano")
    )
    return grouped.filter(F.size("years") >= 2)


def document_versions(obs: DataFrame) -> DataFrame:
    """Per key, how many different documents it carried, first and latest."""
    ok = obs.filter(F.col("doc_status") == "ok")
    order = seen_order()
    return ok.groupBy(*ARCHIVE_KEY).agg(
        F.count_distinct("pdf_sha256").cast("int").alias("n_versions"),
        F.min_by("pdf_sha256", order).alias("first_sha256"),
        F.max_by("pdf_sha256", order).alias("latest_sha256"),
    )


def shared_documents(instruments: DataFrame) -> DataFrame:
    """Documents whose exact bytes serve two or more current instruments."""
    held = instruments.filter(F.col("pdf_sha256").isNotNull())
    return (
        held.groupBy("pdf_sha256")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.max("n_bytes").alias("n_bytes"),
            F.count_distinct("uf").alias("n_states"),
        )
        .filter(F.col("n_keys") >= 2)
    )


def orphan_documents(forms: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored documents no current instrument points to."""
    held = instruments.select("pdf_sha256").filter(F.col("pdf_sha256").isNotNull())
    return forms.join(held, "pdf_sha256", "left_anti").select("pdf_sha256", "n_bytes", "n_refs")


def suspect_documents(forms: DataFrame) -> DataFrame:
    """Stored documents that are not PDFs, flagging those that look like HTML."""
    return forms.filter(~F.col("is_pdf")).select("pdf_sha256", "n_bytes", "looks_html", "n_refs")

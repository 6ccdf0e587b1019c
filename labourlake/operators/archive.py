"""Archive keys, observations and the merge into current state.

An archive key is (uf, ano, tipo, safe_id), where ``safe_id`` is the registry
id with every ``/`` as ``_``. Every record is an *observation* of its key;
``seen_order`` = (run_id, pagina, row_idx) orders a key's observations in
time, since run ids grow and a key belongs to one shard.

The merge has two clocks: metadata always comes from the latest observation,
while the document comes from the latest *successful* one, so a stored
document survives a later failed download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.operators.documents import DEFAULT_ORIGIN, attach_documents, resolve_links
from labourlake.operators.extract import UNKNOWN_TYPE
from labourlake.schemas import ARCHIVE_KEY, INSTRUMENT_COLUMNS

LATEST_FIELDS = [
    "id_mediador",
    "data_registro",
    "data_assinatura",
    "vigencia_inicio",
    "vigencia_fim",
    "partes",
    "link_pdf",
    "fonte",
    "coletado_em",
    "run_id",
    "pagina",
    "row_idx",
    "doc_status",
]


def seen_order():
    """Order of observations within a key; the type code only breaks ties."""
    return F.struct("run_id", "pagina", "row_idx", "tipo_codigo")


def archive_keys(records: DataFrame) -> DataFrame:
    """Add ``safe_id`` and ``archive_path``; a missing year or type gets its default."""
    return records.withColumns(
        {
            "safe_id": F.replace(F.col("id_mediador"), F.lit("/"), F.lit("_")),
            "ano": F.coalesce(F.col("ano"), F.lit("0000")),
            "tipo": F.coalesce(F.col("tipo"), F.lit(UNKNOWN_TYPE)),
        }
    ).withColumn("archive_path", F.concat_ws("/", "uf", "ano", "tipo", "safe_id"))


def observations(records: DataFrame, checksums: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Every record with its archive key, URL, document outcome and hashes."""
    return archive_keys(attach_documents(resolve_links(records, origin), checksums))


OBSERVATION_LOG_COLUMNS = [
    "run_id",
    "uf",
    "tipo_codigo",
    "pagina",
    "row_idx",
    "id_mediador",
    "tipo",
    "ano",
    "safe_id",
    "archive_path",
    "page_sha256",
    "url",
    "doc_status",
    "pdf_sha256",
    "coletado_em",
]


def merge_instruments(obs: DataFrame, order=None) -> DataFrame:
    """One current row per archive key.

    The metadata, lineage and ``doc_status`` come from the latest observation
    by seen_order; ``pdf_sha256`` and ``n_bytes`` from the latest observation
    whose download succeeded, null if none did; ``n_seen`` counts the key's
    observations. ``order`` replaces seen_order when observations come from
    elsewhere too (an older archive). Grouping is by archive key, which is spread evenly (an
    instrument is seen a few times), and the aggregate combines map-side.
    """
    order = seen_order() if order is None else order
    latest = F.struct(*[F.col(c) for c in LATEST_FIELDS])
    document = F.struct("pdf_sha256", "n_bytes")
    merged = obs.groupBy(*ARCHIVE_KEY).agg(
        F.max_by(latest, order).alias("latest"),
        F.max_by(document, F.when(F.col("doc_status") == "ok", order)).alias("document"),
        F.count(F.lit(1)).alias("n_seen"),
    )
    return merged.select(
        *ARCHIVE_KEY,
        *[F.col(f"latest.{c}").alias(c) for c in LATEST_FIELDS[:9]],
        *[F.col(f"latest.{c}").alias(c) for c in LATEST_FIELDS[9:]],
        F.col("document.pdf_sha256").alias("pdf_sha256"),
        F.col("document.n_bytes").alias("n_bytes"),
        "n_seen",
    ).select(*INSTRUMENT_COLUMNS)


def latest_listings(records: DataFrame) -> DataFrame:
    """One row per archive key: its latest record, without a document, and how often it was listed."""
    fields = ["data_registro", "data_assinatura", "vigencia_inicio", "vigencia_fim", "partes", "link_pdf", "run_id", "pagina", "row_idx"]
    latest = F.max_by(F.struct(*fields), seen_order())
    listed = archive_keys(records).groupBy(*ARCHIVE_KEY).agg(latest.alias("latest"), F.count("*").alias("n_seen"))
    return listed.select(*ARCHIVE_KEY, "latest.*", "n_seen")

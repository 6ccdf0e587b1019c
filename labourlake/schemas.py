"""Declared schemas of the captured tables and of the tables this library writes.

Every read passes one of these, so nothing is inferred: a year such as
``0000`` stays text and timestamps stay without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATES = "uf string, idx int"
INSTRUMENT_TYPES = "tipo_codigo string, tipo string"
RUNS = (
    "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, dt_registro_ini string, "
    "dt_registro_fim string, max_workers int, rate_limit_s double"
)
LISTING_PAGES = (
    "run_id bigint, uf string, tipo_codigo string, pagina int, fetched_at timestamp_ntz, html string"
)
FETCH_LOG = (
    "run_id bigint, uf string, tipo_codigo string, pagina int, attempt int, "
    "requested_at timestamp_ntz, status int, html string"
)
BLOBS = "run_id bigint, url string, status int, content binary"
LEGACY_ARCHIVE = "path string, modification_time timestamp_ntz, length bigint, content binary"
DEPOSITED_DOCUMENTS = (
    "document_id bigint, uf string, ano string, tipo string, safe_id string, filed_at timestamp_ntz, content binary"
)
CLAUSE_QUESTIONS = "question_id bigint, question string"

TABLE_SCHEMAS = {
    "states": STATES,
    "instrument_types": INSTRUMENT_TYPES,
    "runs": RUNS,
    "listing_pages": LISTING_PAGES,
    "fetch_log": FETCH_LOG,
    "blobs": BLOBS,
    "legacy_archive": LEGACY_ARCHIVE,
    "deposited_documents": DEPOSITED_DOCUMENTS,
    "clause_questions": CLAUSE_QUESTIONS,
}

# Keys used throughout.
PAGE_KEY = ["run_id", "uf", "tipo_codigo", "pagina"]
SHARD_KEY = ["run_id", "uf", "tipo_codigo"]
ROW_KEY = PAGE_KEY + ["row_idx"]
ARCHIVE_KEY = ["uf", "ano", "tipo", "safe_id"]

# The 12 metadata fields of an instrument, in the order they are written.
RECORD_FIELDS = [
    "id_mediador",
    "tipo",
    "data_registro",
    "data_assinatura",
    "vigencia_inicio",
    "vigencia_fim",
    "partes",
    "link_pdf",
    "uf",
    "ano",
    "fonte",
    "coletado_em",
]

# Columns of the current-state instruments table, in order.
INSTRUMENT_COLUMNS = ARCHIVE_KEY + [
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
    "pdf_sha256",
    "n_bytes",
    "n_seen",
]

INSTRUMENTS = (
    "uf string, ano string, tipo string, safe_id string, id_mediador string, data_registro string, "
    "data_assinatura string, vigencia_inicio string, vigencia_fim string, partes string, "
    "link_pdf string, fonte string, coletado_em timestamp_ntz, run_id bigint, pagina int, "
    "row_idx int, doc_status string, pdf_sha256 string, n_bytes bigint, n_seen bigint"
)

OBSERVATIONS = (
    "run_id bigint, uf string, tipo_codigo string, pagina int, row_idx int, id_mediador string, "
    "tipo string, ano string, safe_id string, archive_path string, page_sha256 string, url string, "
    "doc_status string, pdf_sha256 string, coletado_em timestamp_ntz"
)

# What the listing parser returns for one page.
LISTING_CELL_ROW = T.StructType(
    [
        T.StructField("n_cells", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("link", T.StringType()),
    ]
)
LISTING = T.StructType(
    [
        T.StructField("matched_by", T.StringType()),
        T.StructField("n_tr", T.IntegerType()),
        T.StructField("rows", T.ArrayType(LISTING_CELL_ROW)),
    ]
)

"""From captured listing pages to instrument records.

The flow per page: pick the results table, list its rows (the first is the
header), keep rows with at least seven data cells, name the cells, label the
type from the request's code and add state, year, source tag and collection
time. Pages after a shard's first empty page are dropped (the crawler stopped
there); failed captures are skipped without ending the shard.

Everything after the one parsing function is a built-in expression, so it
runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.functions.columns import join_small, sha256_hex
from labourlake.functions.html_table import parse_listing_column
from labourlake.schemas import PAGE_KEY, ROW_KEY, SHARD_KEY

DEFAULT_CLASS = "table-striped"
MIN_CELLS = 7
SOURCE_TAG = "MEDIADOR"
UNKNOWN_TYPE = "DESCONHECIDO"

# Positions of the named cells in a registry row; cell 1 and cells 7+ are unused.
FIELD_CELLS = [
    ("id_mediador", 0),
    ("data_registro", 2),
    ("data_assinatura", 3),
    ("vigencia_inicio", 4),
    ("vigencia_fim", 5),
    ("partes", 6),
]


def with_listings(pages: DataFrame, css_class: str = DEFAULT_CLASS, min_cells: int = MIN_CELLS) -> DataFrame:
    """Pages with ``listing`` (the parsed table), ``page_sha256`` (SHA-256 of the
    html as UTF-8), ``failed`` (no capture) and ``n_valid`` (data rows with at
    least ``min_cells`` cells) in place of their html."""
    return (
        pages.withColumns(
            {
                "listing": parse_listing_column(F.col("html"), css_class),
                "page_sha256": sha256_hex(F.encode(F.col("html"), "UTF-8")),
            }
        )
        .withColumns(
            {
                "failed": F.col("listing.matched_by") == "failed",
                "n_valid": F.size(
                    F.filter("listing.rows", lambda r, i: (i >= 1) & (r["n_cells"] >= min_cells))
                ).cast("int"),
            }
        )
        .drop("html")
    )


def parse_pages(
    pages: DataFrame, css_class: str = DEFAULT_CLASS, min_cells: int = MIN_CELLS, persist: bool = True
) -> DataFrame:
    """Parse each distinct page once; for the columns see :func:`with_listings`.

    Parsing and hashing run before the de-duplicating shuffle, so later
    branches reuse one parse.

    With ``persist`` the parsed pages are kept (memory, spilling to disk) so
    the cutoff's per-shard summary and the records read one parse; lost
    blocks are recomputed from the scan. The raw html is dropped after
    parsing; page snapshots read it from the scan by hash.
    """
    parsed = with_listings(pages, css_class, min_cells).dropDuplicates(PAGE_KEY)
    return parsed.persist(StorageLevel.MEMORY_AND_DISK) if persist else parsed


def result_tables(parsed: DataFrame) -> DataFrame:
    """Per page, how the results table was chosen and how many ``<tr>`` it has."""
    return parsed.select(*PAGE_KEY, F.col("listing.matched_by").alias("matched_by"), F.col("listing.n_tr").alias("n_tr"))


def _data_rows(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per ``<tr>`` of the chosen table except the first, with its parse."""
    cols = PAGE_KEY + (extra or [])
    return parsed.select(*cols, F.posexplode_outer("listing.rows").alias("row_idx", "row")).filter(
        F.col("row_idx") >= 1
    )


def table_rows(parsed: DataFrame) -> DataFrame:
    """Every table row but the first, with its count of ``<td>`` cells."""
    return _data_rows(parsed).select(*ROW_KEY, F.col("row.n_cells").alias("n_cells"))


def valid_rows(parsed: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Table rows with at least ``min_cells`` data cells: the registry's row shape."""
    return table_rows(parsed).filter(F.col("n_cells") >= min_cells)


def _valid_rows_full(parsed: DataFrame, min_cells: int, extra: list[str] | None = None) -> DataFrame:
    return _data_rows(parsed, extra).filter(F.col("row.n_cells") >= min_cells)


def cell_texts(parsed: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """One row per cell of each valid row, with its markup-free text."""
    return _valid_rows_full(parsed, min_cells).select(
        *ROW_KEY, F.posexplode("row.cells").alias("cell_idx", "text")
    )


def document_links(parsed: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Per valid row, the raw ``href`` of the first anchor of the first cell, or null."""
    return _valid_rows_full(parsed, min_cells).select(*ROW_KEY, F.col("row.link").alias("link_pdf"))


def _field_columns() -> list:
    cols = [F.coalesce(F.get(F.col("row.cells"), i), F.lit("")).alias(name) for name, i in FIELD_CELLS]
    return cols + [F.col("row.link").alias("link_pdf")]


def instrument_fields(parsed: DataFrame, min_cells: int = MIN_CELLS, extra: list[str] | None = None) -> DataFrame:
    """Name the cells of each valid row: the raw registry record."""
    return _valid_rows_full(parsed, min_cells, extra).select(*ROW_KEY, *(extra or []), *_field_columns())


def type_labels(records: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``tipo``, the label of the page's request type code; unknown codes get DESCONHECIDO."""
    labels = types.select("tipo_codigo", F.col("tipo").alias("_tipo"))
    joined = join_small(records, labels, "tipo_codigo", "left", row_bound=types_bound())
    return joined.withColumn("tipo", F.coalesce(F.col("_tipo"), F.lit(UNKNOWN_TYPE))).drop("_tipo")


def types_bound() -> int:
    """The instrument type dimension holds a handful of codes."""
    return 100


def year_of(data_registro) -> F.Column:
    """The year as the registry scraper derives it: the last four characters of
    the registration text, ``0000`` when it is empty. A slice, not a parse."""
    d = F.col(data_registro) if isinstance(data_registro, str) else data_registro
    return F.when(d.isNull() | (d == ""), F.lit("0000")).otherwise(F.right(d, F.lit(4)))


def enrich(records: DataFrame, source_tag: str = SOURCE_TAG) -> DataFrame:
    """Add ``ano``, ``fonte`` and ``coletado_em`` (the page's capture time)."""
    return records.withColumns(
        {
            "ano": year_of("data_registro"),
            "fonte": F.lit(source_tag),
            "coletado_em": F.col("fetched_at"),
        }
    )


def shard_stops(parsed: DataFrame) -> DataFrame:
    """Per shard, the first page that came back with no valid record."""
    return (
        parsed.filter(~F.col("failed") & (F.col("n_valid") == 0))
        .groupBy(*SHARD_KEY)
        .agg(F.min("pagina").alias("stop_pagina"))
    )


def shard_count(parsed: DataFrame) -> int:
    """Number of shards in the pages: the size bound of any per-shard summary.

    Only the key columns are read; no page is parsed for it.
    """
    return parsed.select(*SHARD_KEY).distinct().count()


def with_stops(parsed: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Pages with their shard's ``stop_pagina`` (null when the shard never ended)."""
    bound = shard_count(parsed) if n_shards is None else n_shards
    return join_small(parsed, shard_stops(parsed), SHARD_KEY, "left", row_bound=bound)


def kept_pages(parsed: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Pages before their shard's first empty page; failed pages stay, marked."""
    staged = with_stops(parsed, n_shards)
    return staged.filter(F.col("stop_pagina").isNull() | (F.col("pagina") < F.col("stop_pagina")))


def pagination_cutoff(parsed: DataFrame, n_shards: int | None = None) -> DataFrame:
    """One row per kept page: whether it failed, its valid rows and the shard's stop."""
    return kept_pages(parsed, n_shards).select(*PAGE_KEY, "failed", "n_valid", "stop_pagina")


RECORD_COLUMNS = ROW_KEY + [
    "id_mediador",
    "tipo",
    "data_registro",
    "data_assinatura",
    "vigencia_inicio",
    "vigencia_fim",
    "partes",
    "link_pdf",
    "ano",
    "fonte",
    "coletado_em",
    "page_sha256",
]


def records_of(pages: DataFrame, types: DataFrame, min_cells: int = MIN_CELLS, source_tag: str = SOURCE_TAG) -> DataFrame:
    """Records of already selected parsed pages, labelled and enriched."""
    fields = instrument_fields(pages.filter(~F.col("failed")), min_cells, extra=["fetched_at", "page_sha256"])
    return enrich(type_labels(fields, types), source_tag).select(*RECORD_COLUMNS)


def parsed_records(parsed: DataFrame, types: DataFrame, min_cells: int = MIN_CELLS, n_shards: int | None = None) -> DataFrame:
    """All records that survive the pagination cutoff, enriched, with lineage."""
    return records_of(kept_pages(parsed, n_shards), types, min_cells)

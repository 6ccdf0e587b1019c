"""Jobs that extract records from captured listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.functions.column_order import usual_columns
from labourlake.operators import extract
from labourlake.plans.flow import Flow
from labourlake.schemas import ROW_KEY


def result_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per captured page: how the results table was chosen and its ``<tr>`` count."""
    return extract.result_tables(Flow(spark, root).parsed)


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of each page's results table but the first, with its cell count."""
    return extract.table_rows(Flow(spark, root).parsed)


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows with at least seven data cells."""
    return extract.valid_rows(Flow(spark, root).parsed)


def cell_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each cell of each valid row with its markup-free text."""
    return extract.cell_texts(Flow(spark, root).parsed)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's raw document link."""
    return extract.document_links(Flow(spark, root).parsed)


def instrument_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's cells named as the registry record."""
    return extract.instrument_fields(Flow(spark, root).parsed)


def repaired_fields(pages: DataFrame, css_class: str = extract.DEFAULT_CLASS) -> DataFrame:
    """The registry records of pages whose columns may stand in any order."""
    usual = pages.withColumn("html", usual_columns(F.col("html"), css_class))
    return extract.instrument_fields(extract.parse_pages(usual, css_class, persist=False))


def type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each record's type label from its page's request code."""
    flow = Flow(spark, root)
    fields = extract.instrument_fields(flow.parsed)
    return extract.type_labels(fields, flow.types).select(*ROW_KEY, "tipo")


def enrich_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record with type label, year, source tag and collection time."""
    flow = Flow(spark, root)
    fields = extract.instrument_fields(flow.parsed, extra=["fetched_at"])
    enriched = extract.enrich(extract.type_labels(fields, flow.types))
    return enriched.select(*ROW_KEY, "tipo", "ano", "fonte", "coletado_em")


def pagination_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Pages kept before each shard's first empty page, with failures marked."""
    flow = Flow(spark, root)
    return extract.pagination_cutoff(flow.parsed, flow.n_shards)


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """All records that survive the pagination cutoff, enriched, with lineage."""
    return Flow(spark, root).records


def instrument_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records listed per run, state, year and type, and how many link a document."""
    return (
        Flow(spark, root)
        .records.groupBy("run_id", "uf", "ano", "tipo")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("link_pdf").alias("n_with_link"),
        )
    )

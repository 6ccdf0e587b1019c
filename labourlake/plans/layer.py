"""The structured layer over the archive: typed instruments with what they name and state.

An instrument is accepted if its validity is known and in order; all others are
set apart, unchanged, with the reason. Clauses and wage floors of accepted
instruments get tables of their own. All tables are released together, and only
if every instrument is in exactly one of the first two.

Layout under ``out``, read with :func:`labourlake.sinks.releases.read_released`::

    instruments/      accepted instruments, by state, year and type
    quarantine/       all other instruments with their raw values and a reason
    clauses/          clauses of accepted instruments' documents
    wage_floors/      wage floors of accepted instruments' documents
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.functions.columns import strict_date
from labourlake.operators import texts
from labourlake.operators.catalog import party_names, tax_ids
from labourlake.operators.deposits import clause_texts
from labourlake.plans.flow import Flow
from labourlake.schemas import ARCHIVE_KEY
from labourlake.session import fresh_output
from labourlake.sinks import releases, writers

STRUCTURED = (
    "uf string, ano string, tipo string, safe_id string, reg_date date, valid_from date, valid_to date, "
    "parties array<string>, cnpjs array<string>, has_document boolean"
)


def rejection() -> Column:
    """Why an instrument can't be used, or null."""
    start, end = strict_date("vigencia_inicio"), strict_date("vigencia_fim")
    return (
        F.when(start.isNull(), "validity has no start date")
        .when(end.isNull(), "validity has no end date")
        .when(start > end, "validity ends before it starts")
    )


def structured(instruments: DataFrame) -> DataFrame:
    """Instruments with real dates and with their parties and tax ids as lists."""
    none = F.array().cast("array<string>")
    return instruments.select(
        *ARCHIVE_KEY,
        strict_date("data_registro").alias("reg_date"),
        strict_date("vigencia_inicio").alias("valid_from"),
        strict_date("vigencia_fim").alias("valid_to"),
        F.coalesce(party_names("partes"), none).alias("parties"),
        F.coalesce(F.array_sort(F.array_distinct(tax_ids("partes"))), none).alias("cnpjs"),
        F.col("pdf_sha256").isNotNull().alias("has_document"),
    )


def build_layer(spark: SparkSession, flow: Flow, out: str) -> DataFrame:
    """Build and release the layer at ``out``; its accepted instruments."""
    # Stored once, so that all tables see the same instruments.
    path = fresh_output(spark, "merged")
    flow.instruments.withColumn("reason", rejection()).write.parquet(path)
    merged = spark.read.parquet(path)
    accepted = merged.filter("reason is null").drop("reason")

    documents = flow.document_texts
    clauses = documents.select("pdf_sha256", F.posexplode(clause_texts(F.col("text"))).alias("clause_idx", "clause"))
    clauses = clauses.select("pdf_sha256", "clause_idx", "clause.title", "clause.text")

    def placed(rows: DataFrame) -> DataFrame:
        return texts.per_instrument(accepted, rows, flow.document_refs).drop("id_mediador")

    def whole(written: dict[str, DataFrame]) -> None:
        keys = written["instruments"].select(*ARCHIVE_KEY).unionByName(written["quarantine"].select(*ARCHIVE_KEY))
        before = merged.select(*ARCHIVE_KEY)
        if not (keys.exceptAll(before).isEmpty() and before.exceptAll(keys).isEmpty()):
            raise RuntimeError("the layer would lose or double an instrument")

    tables = {
        "instruments": (structured(accepted), writers.PARTITIONS),
        "quarantine": (merged.filter("reason is not null"), []),
        "clauses": (placed(clauses), []),
        "wage_floors": (placed(texts.document_wage_floors(documents)), []),
    }
    releases.publish(spark, out, tables, whole)
    documents.unpersist()
    columns = [column.split()[0] for column in STRUCTURED.split(", ")]
    return releases.read_released(spark, out, "instruments", STRUCTURED).select(*columns)

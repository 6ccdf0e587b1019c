"""Jobs over current instruments: typed view, calendar, parties and tax ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.operators import aliases, catalog, overlaps, parties
from labourlake.plans.flow import Flow
from labourlake.sources.tables import read_table


def typed_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Current instruments with four real dates and quality flags."""
    return catalog.typed_instruments(Flow(spark, root).instruments)


def _latest_run_day(spark: SparkSession, root: str) -> dt.date:
    """The day the latest run started: the reference date of date reports."""
    return read_table(spark, root, "runs").agg(F.max("started_at")).first()[0].date()


def registration_window(spark: SparkSession, root: str) -> DataFrame:
    """Records registered from 2010-01-01 to the end of the latest run's window."""
    from labourlake.jobs.crawl import _latest_window_end

    return catalog.registration_window(Flow(spark, root).records, end=_latest_window_end(spark, root))


def active_instruments_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Instruments in force per month, state and type, over all months."""
    return catalog.active_instruments_by_month(catalog.typed_instruments(Flow(spark, root).instruments))


def expiring_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instruments expiring within 60 days of the latest run's start."""
    flow = Flow(spark, root)
    typed = catalog.typed_instruments(flow.instruments)
    return catalog.expiring_instruments(typed, flow.instruments, _latest_run_day(spark, root), 60)


def registration_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Signature-to-registration lag per state and type."""
    return catalog.registration_lag_stats(catalog.typed_instruments(Flow(spark, root).instruments))


def coverage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Instruments and document coverage with subtotals."""
    return catalog.coverage_rollup(Flow(spark, root).instruments)


def party_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per party of each current instrument."""
    return catalog.party_split(Flow(spark, root).instruments)


def cnpj_index(spark: SparkSession, root: str) -> DataFrame:
    """Company tax ids mentioned in current instruments."""
    return catalog.cnpj_index(Flow(spark, root).instruments)


def instruments_by_cnpj(spark: SparkSession, root: str, cnpjs: list[str] | None = None, uf: str | None = None) -> DataFrame:
    """Current instruments naming given tax ids. Without ``cnpjs`` it looks
    up the ten ids named by the most instruments, a report of the most
    connected companies."""
    flow = Flow(spark, root)
    index = catalog.cnpj_index(flow.instruments)
    if cnpjs is None:
        top = index.groupBy("cnpj").count().orderBy(F.desc("count"), "cnpj").limit(10)
        cnpjs = [r[0] for r in top.collect()]
    return catalog.instruments_by_cnpj(index, flow.instruments, cnpjs, uf)


def approx_distinct_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct registry ids per state and type over all runs."""
    return catalog.approx_distinct_instruments(Flow(spark, root).records)


def document_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of stored document sizes per type."""
    return catalog.document_size_quantiles(Flow(spark, root).instruments)


def party_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Parties grouped into the networks their shared instruments form."""
    return parties.party_network_components(Flow(spark, root).instruments)


def party_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each party of each current instrument as a workers' union, an
    employers' union or an employer, with its company tax id if named."""
    return parties.party_roles(Flow(spark, root).instruments)


def bargaining_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a union or employer had no instrument in force between two that were."""
    return parties.bargaining_gaps(Flow(spark, root).instruments)


def overlapping_agreements(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and party, its other instruments in force at the same time."""
    return overlaps.overlapping_agreements(Flow(spark, root).instruments)


def party_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the usual spelling of party names that look misspelt."""
    return aliases.party_aliases(Flow(spark, root).instruments)

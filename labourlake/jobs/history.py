"""Jobs on how the archive changes across runs, and on stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labourlake.operators import history
from labourlake.plans.flow import Flow
from labourlake.sinks import writers


def metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Field-level changes of instruments between runs."""
    return history.metadata_changes(Flow(spark, root).observations)


def new_instruments_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Instruments seen, and seen for the first time, per run and shard."""
    return history.new_instruments_per_run(Flow(spark, root).observations)


def vanished_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instruments a later crawl of their shard no longer listed."""
    flow = Flow(spark, root)
    return history.vanished_instruments(flow.observations, flow.kept, flow.n_shards)


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Archive keys reached from different registry ids."""
    return history.id_collisions(Flow(spark, root).observations)


def year_moved_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids archived under more than one year."""
    return history.year_moved_instruments(Flow(spark, root).instruments)


def document_versions(spark: SparkSession, root: str) -> DataFrame:
    """Documents each instrument carried across runs."""
    return history.document_versions(Flow(spark, root).observations)


def shared_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents serving several current instruments."""
    return history.shared_documents(Flow(spark, root).instruments)


def _forms(flow: Flow) -> DataFrame:
    return writers.document_forms(flow.observations, flow.blobs)


def orphan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents no current instrument points to."""
    flow = Flow(spark, root)
    return history.orphan_documents(_forms(flow), flow.instruments)


def suspect_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that are not PDFs."""
    return history.suspect_documents(_forms(Flow(spark, root)))

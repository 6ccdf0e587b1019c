"""Streaming jobs over a tables folder, each with its own output and checkpoint
under the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labourlake.session import fresh_output
from labourlake.streaming import jobs as streams


def stream_shard_progress(spark: SparkSession, root: str) -> DataFrame:
    """Live pages, failed pages and parsed rows per run and shard."""
    return streams.stream_shard_progress(spark, root, fresh_output(spark, "stream-progress"))


def fetch_error_windows(spark: SparkSession, root: str) -> DataFrame:
    """Listing request error rate per run in 15-minute windows."""
    return streams.fetch_error_windows(spark, root, fresh_output(spark, "stream-errors"))


def stream_pacing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listing requests that broke the 1 s rate limit."""
    return streams.stream_pacing_alerts(spark, root, fresh_output(spark, "stream-pacing"))


def stream_document_status(spark: SparkSession, root: str) -> DataFrame:
    """Document outcome counts per run as pages arrive."""
    return streams.stream_document_status(spark, root, fresh_output(spark, "stream-docs"))


def stream_first_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's first sighting over all runs."""
    return streams.stream_first_sightings(spark, root, fresh_output(spark, "stream-first"))


def stream_ingest_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive kept current while listing pages stream in."""
    table = f"instruments_{uuid.uuid4().hex[:10]}"
    return streams.stream_ingest_archive(spark, root, fresh_output(spark, "stream-archive"), table)


def stream_document_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of each successful document body as responses stream in, once per hash."""
    return streams.stream_document_texts(spark, root, fresh_output(spark, "stream-texts"))


def incremental_shard_state(spark: SparkSession, root: str) -> DataFrame:
    """Live state of each shard: end, records, missing pages and completeness."""
    return streams.incremental_shard_state(spark, root, fresh_output(spark, "stream-shards"))

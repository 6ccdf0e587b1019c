"""Replay-safe results of micro-batch jobs, and partition replacement.

Streaming jobs that depend on a whole shard (the pagination cutoff, pacing
gaps, first sightings) keep arrived rows in a store, in one folder per state
and type code, recompute the groups a micro-batch touched from their folders,
and publish the new result of
those groups under the batch id. The current result is, per group, the rows
of the latest batch that touched it. Publishing appends only, and a replayed
batch writes identical rows, so a restart from the checkpoint is harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.sinks.writers import _exists


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; earlier values return at the end."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def add_to_groups(
    spark: SparkSession, rows: DataFrame, path: str, groups: list[tuple[str, str | None]], known_codes: list[str] | None = None
) -> DataFrame:
    """Append ``rows`` to the store at ``path``; all stored rows of ``groups``.

    A group is a state and a type code; None stands for every code but
    ``known_codes``. Only the groups' folders are read. A replayed batch
    appends copies.
    """
    rows.repartition("uf", "tipo_codigo").write.mode("append").partitionBy("uf", "tipo_codigo").parquet(path)
    code = F.col("tipo_codigo")
    wanted = F.lit(False)
    for uf, found in groups:
        wanted |= (F.col("uf") == uf) & (~code.isin(known_codes or []) if found is None else code == found)
    return spark.read.schema(rows.schema).parquet(path).filter(wanted)


def publish(rows: DataFrame, touched: DataFrame, out: str, batch_id: int) -> None:
    """Publish the complete new result of the touched groups under ``batch_id``."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out}/rows")
    touched.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out}/versions")


def current(spark: SparkSession, out: str, group: list[str], schema) -> DataFrame:
    """The current result: per group, the rows of the latest batch that touched it."""
    from pyspark.sql import types as T

    versions_schema = T.StructType([schema[c] for c in group] + [T.StructField("batch_id", T.LongType())])
    rows_schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, f"{out}/versions"):
        return spark.createDataFrame([], schema)
    latest = spark.read.schema(versions_schema).parquet(f"{out}/versions").groupBy(*group).agg(
        F.max("batch_id").alias("batch_id")
    )
    rows = spark.read.schema(rows_schema).parquet(f"{out}/rows") if _exists(spark, f"{out}/rows") else None
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(latest, group + ["batch_id"], "left_semi").drop("batch_id").distinct()


def partitioned_table(spark: SparkSession, name: str, path: str, ddl: str, partitions: list[str]) -> str:
    """Register a session table over a partitioned folder (created on first use)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'"
    )
    if _exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, stale: list[dict], partitions: list[str]) -> None:
    """Replace the partitions present in ``rows`` in full, and clear the
    ``stale`` partitions that no longer hold any row. Spark performs both
    overwrites; nothing else in the table changes."""
    data_cols = [c for c in spark.table(table).columns if c not in partitions]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows.select(*data_cols, *partitions).write.insertInto(table, overwrite=True)
    empty_select = ", ".join(f"CAST(NULL AS {spark.table(table).schema[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
    for part in stale:
        spec = ", ".join(f"{k} = '{str(v).replace(chr(39), chr(39) * 2)}'" for k, v in part.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {empty_select} WHERE false")

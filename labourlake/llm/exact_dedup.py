"""Exact duplicates of texts, with the largest groups taken out before any shuffle.

A Misra-Gries summary of the text digests names the few digests that may hold
a large share of all rows. They are counted exactly, and those that do hold it
are broadcast, so their rows get their answer where they are read. Every other
digest takes an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlake.llm.common import ascii_lower, stored

# A digest with at least this share of all rows is heavy; so at most 1,000 are.
HEAVY_SHARE = 0.001

# Counters of the Misra-Gries summary. It misses no digest with more than
# about 3.5 / COUNTERS of the rows, which is below HEAVY_SHARE.
COUNTERS = 16_384


def normalised(text):
    return ascii_lower(F.coalesce(text, F.lit("")))


def heavy_groups(digests: DataFrame) -> DataFrame:
    """``digest, winner, group_size`` of each digest with a share of at least :data:`HEAVY_SHARE`.

    ``digests`` has the columns ``digest, doc_id, row``; it is read twice.
    """
    likely = digests.agg(F.expr(f"approx_top_k(digest, {round(1 / HEAVY_SHARE)}, {COUNTERS})").alias("top"), F.count("*").alias("n_rows"))
    likely = likely.select("n_rows", F.explode("top").alias("top")).select("n_rows", F.col("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(likely), "digest")
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "row")).alias("winner"),
            F.count("*").alias("group_size"),
            F.first("n_rows").alias("n_rows"),
        )
        .filter(F.col("group_size") >= F.greatest(F.lit(2), F.col("n_rows") * HEAVY_SHARE))
        .drop("n_rows")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of equal texts stays.

    Texts are equal when they are the same after lower-casing A-Z; a null text
    counts as empty. The row with the largest id stays (null is the smallest);
    if that id repeats, exactly one of its rows does. Other columns of ``docs``
    are ignored, and an empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text_digests",
    )
    heavy = F.broadcast(stored(heavy_groups(digests), "heavy_digests"))
    group = Window.partitionBy("digest")
    light = digests.join(heavy, "digest", "left_anti").select(
        "*",
        F.max(F.struct("doc_id", "row")).over(group).alias("winner"),
        F.count("*").over(group).alias("group_size"),
    )
    return (
        digests.join(heavy, "digest")
        .unionByName(light)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("winner.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with all their columns.

    Of rows that repeat both id and text, any one stays.
    """
    marks = mark_duplicates(docs, id_col, text_col)
    winners = marks.groupBy("text_sha256").agg(
        F.max("keep_id").alias("__keep_id"), F.sum((F.col("doc_id").eqNullSafe(F.col("keep_id"))).cast("int")).alias("__rows")
    ).withColumnRenamed("text_sha256", "__digest")
    winners = stored(winners, "kept_digests")
    keyed = docs.withColumn("__text_digest", F.sha2(normalised(F.col(text_col)), 256))
    kept = keyed.join(
        winners, (F.col("__text_digest") == F.col("__digest")) & F.col(id_col).eqNullSafe(F.col("__keep_id"))
    )
    single = kept.filter("__rows = 1").select(*docs.columns)
    if winners.filter("__rows > 1").isEmpty():
        return single
    repeated = kept.filter("__rows > 1").dropDuplicates(["__digest"]).select(*docs.columns)
    return single.unionByName(repeated)

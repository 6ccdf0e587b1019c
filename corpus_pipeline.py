"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the tables folder. Its result is written and read again as the next one's
documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.llm import exact_dedup, leaks, packing, queries, simhash, toxicity
from labourlake.llm.common import remove_steps, stored, table, written_steps


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id, null or not, and text are not together in ``rejected`` (``doc_id, text_hash``).

    Ids may be null or repeat, so an id alone doesn't name a document.
    """
    listed = rejected.select(F.col("doc_id").alias("__rejected_id"), F.col("text_hash").alias("__rejected_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__rejected_id")) & (F.xxhash64(docs["text"]) == F.col("__rejected_hash"))
    return docs.join(listed, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is more likely clean than toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, root, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; if that id repeats, one of its texts."""
    groups = simhash.near_duplicate_groups(docs)
    return without(docs, stored(groups.filter(~F.col("kept")), "near_copies"))


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = leaks.find_leaks(docs, table(spark, root, "benchmark"))
    return without(docs, stored(found.filter("n_hit > 0"), "leaked"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences that hold every document left."""
    return packing.pack_sequences(packing.count_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``.

    What a stage wrote on its way goes when its result is written, and that
    result goes when the next stage has its own; only the last one stays.
    """
    docs, last = table(spark, root, "documents"), []
    for name, stage in STAGES:
        with written_steps() as folders:
            docs = stored(stage(spark, docs, root), name)
        remove_steps(spark, last + folders[:-1])
        last = folders[-1:]
    return docs

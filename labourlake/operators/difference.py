"""Finds where two archives differ by comparing hash trees.

Each side's instruments are spread over leaves by a hash of their key. A leaf's
digest combines those of its instruments, a node's those of the leaves below
it. Equal nodes hold equal instruments, so only branches whose digests differ
are followed, and only instruments in differing leaves are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.operators.archive import archive_keys
from labourlake.operators.history import TRACKED_FIELDS
from labourlake.schemas import ARCHIVE_KEY

# Levels below the root, and the bits of a key's hash that each of them adds.
LEVELS, LEVEL_BITS = 4, 4

COMPARED = [*TRACKED_FIELDS, "document"]


def old_instruments(folders: DataFrame) -> DataFrame:
    """The latest folder of each key of an older archive that was scanned without bodies."""
    document = F.when(F.col("n_bytes") > 0, F.col("pdf_sha256")).alias("document")
    latest = F.max_by(F.struct(*TRACKED_FIELDS, document), F.struct("coletado_em", "folder"))
    return archive_keys(folders).groupBy(*ARCHIVE_KEY).agg(latest.alias("latest")).select(*ARCHIVE_KEY, "latest.*")


def store_hash_tree(instruments: DataFrame, path: str) -> None:
    """Store instruments (archive key and :data:`COMPARED`) under ``path`` with the nodes of their tree."""
    spark = instruments.sparkSession
    leaf = F.shiftrightunsigned(F.xxhash64(*ARCHIVE_KEY), 64 - LEVELS * LEVEL_BITS)
    rows = instruments.select(leaf.alias("leaf"), *ARCHIVE_KEY, *COMPARED)
    # In the order of leaves, so that a search reads only the parts of files that hold its own.
    rows.repartitionByRange("leaf", *ARCHIVE_KEY).sortWithinPartitions("leaf").write.parquet(f"{path}/instruments")

    # Null and empty values must differ, so each is hashed with its presence.
    values = [x for c in [*ARCHIVE_KEY, *COMPARED] for x in (F.col(c), F.col(c).isNull())]
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"digest_{seed}") for seed in (1, 2)]
    leaves = spark.read.parquet(f"{path}/instruments").groupBy("leaf").agg(*digests)
    levels = leaves.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
    node = F.expr(f"shiftright(leaf, (({LEVELS} - level) * {LEVEL_BITS}))")
    nodes = levels.groupBy("level", node.alias("node")).agg(*[F.bit_xor(d).alias(d) for d in ("digest_1", "digest_2")])
    nodes.coalesce(1).write.parquet(f"{path}/nodes")


def differing_leaves(spark: SparkSession, old: str, new: str) -> list[int]:
    """The leaves in which two stored trees differ: at most ``2 ** (LEVELS * LEVEL_BITS)``."""
    differing = [0]
    for level in range(1, LEVELS + 1):
        parents = F.broadcast(spark.createDataFrame([(node,) for node in differing], "parent long"))

        def below(path: str) -> DataFrame:
            nodes = spark.read.parquet(f"{path}/nodes").filter(F.col("level") == level)
            return nodes.join(parents, F.shiftright("node", LEVEL_BITS) == F.col("parent"), "left_semi")

        a, b = below(old), below(new)
        either = a.exceptAll(b).union(b.exceptAll(a)).select("node").distinct()
        differing = sorted(row[0] for row in either.collect())
        if not differing:
            break
    return differing


def archive_difference(spark: SparkSession, old: str, new: str) -> DataFrame:
    """One row per archive key on which two stored trees differ.

    ``state`` is ``only_old``, ``only_new`` or ``changed``, and ``fields`` the
    names of the changed fields in order, empty for keys on one side only.
    """
    leaves = differing_leaves(spark, old, new)
    wanted = F.broadcast(spark.createDataFrame([(leaf,) for leaf in leaves], "leaf long"))
    first, last = (leaves[0], leaves[-1]) if leaves else (0, -1)

    def opened(path: str, side: str) -> DataFrame:
        rows = spark.read.parquet(f"{path}/instruments").filter(F.col("leaf").between(first, last))
        return rows.join(wanted, "leaf", "left_semi").select(*ARCHIVE_KEY, F.struct(*COMPARED).alias(side))

    both = opened(old, "old").join(opened(new, "new"), ARCHIVE_KEY, "full")
    changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(COMPARED)]
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    fields = F.when(one_sided, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed)))
    state = F.when(F.col("new").isNull(), "only_old").when(F.col("old").isNull(), "only_new").otherwise("changed")
    return both.select(*ARCHIVE_KEY, state.alias("state"), fields.alias("fields")).filter(one_sided | (F.size("fields") > 0))

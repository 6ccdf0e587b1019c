"""How many instruments crawl runs share, from a small stored sketch per run.

A theta sketch keeps the smallest hashes of a run's archive keys, at most
``2 ** SKETCH_BITS`` of them. Sketches can be intersected, so any two runs are
compared without their records. The error of each estimate is below 5% of the
instruments that either run has, and usually below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.operators.archive import archive_keys

SKETCH_BITS = 14


def run_sketches(records: DataFrame) -> DataFrame:
    """``run_id, sketch``: the archive keys of each run's records, repeats counted once."""
    return archive_keys(records).groupBy("run_id").agg(F.theta_sketch_agg("archive_path", SKETCH_BITS).alias("sketch"))


def shared_instruments(sketches: DataFrame) -> DataFrame:
    """Estimates for each pair of runs: the instruments of both and those they share."""
    a, b = (sketches.select(F.col("run_id").alias(f"run_{x}"), F.col("sketch").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("run_a") < F.col("run_b"))
    sizes = [F.theta_sketch_estimate(c).alias(name) for c, name in (("a", "n_a"), ("b", "n_b"), (F.theta_intersection("a", "b"), "n_shared"))]
    return pairs.select("run_a", "run_b", *sizes)

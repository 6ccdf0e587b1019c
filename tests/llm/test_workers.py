"""All document jobs run on workers that don't have this package."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import importlib.util, inspect, sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
known = spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("labourlake") is not None).first()
assert not known, "workers can import the package"
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from labourlake.llm import conversations, queries
from labourlake.llm.common import table
jobs = [f for _, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and list(inspect.signature(f).parameters) == ["spark", "root"]]
assert len(jobs) >= 12
for job in [*jobs, corpus_pipeline.run]:
    assert not job(spark, sys.argv[2]).isEmpty(), job.__name__
audits, repaired = conversations.repair_conversations(table(spark, sys.argv[2], "conversations"))
assert audits.count() == conversations.conversation_digests(repaired).count()
"""


def test_jobs_run_without_the_package_on_workers(small_root, tmp_path):
    clean = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "SPARK_HOME", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    run = [sys.executable, "-c", SCRIPT, REPO, small_root, str(tmp_path / "shared")]
    done = subprocess.run(run, cwd=tmp_path, env=clean, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]

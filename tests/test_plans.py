"""Plan properties that keep the jobs cheap at scale: document bytes stay
out of shuffles and shard filters reach the file scan."""

import re

from labourlake.jobs import archive, crawl, documents, history


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_inputs(plan: str) -> list[str]:
    """The node under each shuffle or broadcast in a plan's text."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange" in line]


def test_document_bytes_never_reach_a_shuffle(spark, small_root):
    jobs = [
        documents.attach_documents,
        documents.document_checksums,
        documents.merge_instruments,
        history.orphan_documents,
        history.suspect_documents,
        archive.checksum_audit,
    ]
    for job in jobs:
        plan = physical_plan(job(spark, small_root))
        assert "content#" in plan  # the bodies are read, to be hashed
        for node in exchange_inputs(plan):
            assert "content#" not in node, (job.__name__, node)


def test_migration_shuffles_no_old_document(spark, small_root):
    nodes = exchange_inputs(physical_plan(archive.migrate_legacy_archive(spark, small_root)))
    assert nodes and not any("content#" in node for node in nodes)


def test_shard_filter_reaches_the_scan(spark, small_root):
    plan = physical_plan(crawl.shard_filter(spark, small_root))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scans[0]).group(1)
    assert "EqualTo(uf,SC)" in pushed and "EqualTo(tipo_codigo,1)" in pushed

"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from labourlake.jobs import archive, crawl, documents
from tests.conftest import assert_same_rows, data_root

CASES = [
    (crawl.resolve_attempts, crawl.RESOLVE_ATTEMPTS_SQL),
    (crawl.request_pacing, crawl.REQUEST_PACING_SQL),
    (crawl.shard_grid, crawl.SHARD_GRID_SQL),
    (crawl.listing_requests, crawl.LISTING_REQUESTS_SQL),
    (crawl.shard_filter, crawl.SHARD_FILTER_SQL),
    (crawl.repeated_page_captures, crawl.REPEATED_PAGE_CAPTURES_SQL),
    (crawl.late_pages, crawl.LATE_PAGES_SQL),
    (documents.document_checksums, documents.DOCUMENT_CHECKSUMS_SQL),
    (archive.listing_scan, archive.LISTING_SCAN_SQL),
    (archive.checksum_audit, archive.CHECKSUM_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)

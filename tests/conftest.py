import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from labourlake.session import local_session

TABLES = [
    "states",
    "instrument_types",
    "runs",
    "listing_pages",
    "fetch_log",
    "blobs",
    "legacy_archive",
]


def data_root(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="labourlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return (type(v).__name__, v)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = normalized(got), normalized(expected)
    for a, b in zip(g, e):
        assert a == b, f"row differs:\n got {a}\n exp {b}"

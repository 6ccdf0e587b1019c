"""Overlaps and documents as of a run, against plain loops over made-up rows."""

import datetime as dt
import random

from labourlake.functions import columns
from labourlake.operators.documents import document_as_of


def test_documents_as_of_a_run_equal_a_loop(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(columns.join_hot_split, "__defaults__", ("inner", 20))  # some addresses are hot
    urls = [None, "/hot", "/hot", "/hot", "/a", "/b", "/c", "/never"]
    records = [(rng.randint(1, 9), "SP", "1", 1, i, rng.choice(urls)) for i in range(400)]
    captures = [(run, url, rng.random() < 0.4) for run in range(0, 11) for url in urls[1:-1:2] + ["/a"] if rng.random() < 0.8]
    captures = {(run, url): (run, url, ok, f"{run}{url}" if ok else None, run if ok else 0) for run, url, ok in captures}
    want = []
    for run, *place, url in records:
        good = [c for c in captures.values() if c[1] == url and c[2] and c[0] <= run]
        run_id, _, _, sha, size = max(good, default=(None,) * 5)
        want.append((run, *place, url, run_id, sha, size))
    linked = spark.createDataFrame(records, "run_id long, uf string, tipo_codigo string, pagina int, row_idx int, url string")
    checksums = spark.createDataFrame(list(captures.values()), "run_id long, url string, ok boolean, pdf_sha256 string, n_bytes long")
    assert sorted(map(tuple, document_as_of(linked, checksums).collect()), key=repr) == sorted(want, key=repr)

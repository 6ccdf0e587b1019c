"""Run sketches, archive differences and the chunked store against plain versions on made-up rows."""

import hashlib
import random

import pytest

from labourlake.operators import difference, run_sketches
from labourlake.schemas import ARCHIVE_KEY
from labourlake.sinks import chunks


def test_shared_instruments_within_the_stated_error(spark):
    runs = {1: range(0, 60_000), 2: range(50_000, 90_000), 3: range(200_000, 200_010), 4: range(0, 60_000)}
    rows = spark.createDataFrame([(run, r.start, r.stop) for run, r in runs.items()], "run_id long, a long, b long")
    ids = rows.selectExpr("run_id", "'SP' as uf", "'2023' as ano", "'ACT' as tipo", "explode(sequence(a, b - 1)) as n")
    records = ids.selectExpr("run_id", "uf", "ano", "tipo", "concat('SP', n, '/2023') as id_mediador")
    got = {(r["run_a"], r["run_b"]): r for r in run_sketches.shared_instruments(run_sketches.run_sketches(records.union(records))).collect()}
    assert len(got) == 6
    for (a, b), r in got.items():
        x, y = set(runs[a]), set(runs[b])
        for found, want in ((r["n_a"], x), (r["n_b"], y), (r["n_shared"], x & y)):
            assert abs(found - len(want)) <= 0.05 * len(x | y)


def test_differences_equal_a_comparison_of_all_keys(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    columns = [*ARCHIVE_KEY, *difference.COMPARED]
    old = {i: ["SP", "n/d", "ACT", str(i), *[rng.choice([None, "", "a"]) for _ in difference.COMPARED]] for i in range(500)}
    new = {i: list(row) for i, row in old.items() if i % 50}
    for i in rng.sample(sorted(new), 12):
        new[i][4 + rng.randrange(len(difference.COMPARED))] = rng.choice([None, "", "b"])
    new |= {1000 + i: ["SC", "2020", "CCT", str(i), *["x"] * len(difference.COMPARED)] for i in range(5)}
    want = [(*old[i][:4], "only_old", []) for i in old.keys() - new.keys()] + [(*new[i][:4], "only_new", []) for i in new.keys() - old.keys()]
    for i in old.keys() & new.keys():
        fields = sorted(c for c, a, b in zip(columns, old[i], new[i]) if a != b)
        want += [(*old[i][:4], "changed", fields)] if fields else []
    schema = ", ".join(f"{c} string" for c in columns)
    paths = [str(tmp_path / side) for side in ("old", "new")]
    for path, rows in zip(paths, (old, new)):
        difference.store_hash_tree(spark.createDataFrame([tuple(r) for r in rows.values()], schema), path)
    assert sorted(map(tuple, difference.archive_difference(spark, *paths).collect())) == sorted(want)
    assert len(difference.differing_leaves(spark, *paths)) <= len(want)
    assert difference.archive_difference(spark, paths[0], paths[0]).isEmpty()


def revised(rng, data):
    at = rng.randrange(len(data))
    return data[:at] + rng.randbytes(rng.randint(0, 9)) + data[at + rng.randint(0, 9) :]


def test_cuts_follow_the_content():
    rng = random.Random(9)
    sizes, shared = [], 0
    for _ in range(300):
        common = rng.randbytes(6 * 256)
        sides = []
        for _ in "ab":
            before = rng.randbytes(rng.randint(0, 3000))
            data = before + common + rng.randbytes(rng.randint(0, 3000))
            ends = chunks.cuts(data, 256)
            assert ends[-1] == len(data)
            spans = list(zip([0, *ends], ends))
            sizes += [b - a for a, b in spans]
            sides.append({data[a:b] for a, b in spans if a >= len(before) and b <= len(before) + len(common)})
        shared += bool(sides[0] & sides[1])
    assert shared >= 0.95 * 300
    assert 128 <= sum(sizes) / len(sizes) <= 512 and max(sizes) <= 2048
    assert max(b - a for a, b in zip([0, *chunks.cuts(bytes(50_000), 256)], chunks.cuts(bytes(50_000), 256))) <= 2048


def test_documents_come_back_whole_and_are_stored_once(spark, tmp_path):
    rng = random.Random(10)
    first = [rng.randbytes(20_000), b"x", bytes(9_000), b"%PDF " * 3_000]
    documents = first + [revised(rng, first[0]) for _ in range(5)] + first[:1]
    rows = [(hashlib.sha256(d).hexdigest(), d) for d in documents]
    out, want = str(tmp_path / "store"), sorted({(h, len(d), d) for h, d in rows})
    sizes = []
    for _ in range(2):
        chunks.store_chunked(spark, spark.createDataFrame(rows, "pdf_sha256 string, content binary"), out)
        got = chunks.rebuilt_documents(spark, out).collect()
        assert sorted((r[0], r[1], bytes(r[2])) for r in got) == want
        stored = spark.read.schema(chunks.CHUNKS).parquet(f"{out}/chunks")
        sizes.append(stored.selectExpr("count(*)", "count(distinct chunk_sha256)", "sum(length(chunk))").first())
    assert sizes[0] == sizes[1] and sizes[0][0] == sizes[0][1]
    assert sizes[0][2] < 40_000  # the revisions share most of their bytes


def test_a_damaged_chunk_is_an_error(spark, tmp_path):
    out = str(tmp_path / "store")
    chunks.store_chunked(spark, spark.createDataFrame([("not its hash", b"abc")], "pdf_sha256 string, content binary"), out)
    with pytest.raises(Exception, match="damaged document"):
        chunks.rebuilt_documents(spark, out).collect()

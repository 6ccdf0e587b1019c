"""Documents are read whole, and results don't depend on file layout or time zone. All input is made up."""

import base64
import datetime as dt
import hashlib
import os
import zlib

import pytest
from labourlake.jobs import documents
from labourlake.operators import crawl, texts
from labourlake.sinks.writers import document_forms, metadata_json
from labourlake.sources.tables import read_table
from labourlake.streaming import jobs as streams


def one_text(spark, text):
    return spark.createDataFrame([("a", text)], "pdf_sha256 string, text string")


def test_clauses_past_one_hundred_and_after_wide_gaps(spark):
    text = (
        "CLÁUSULA CENTÉSIMA DÉCIMA - FÉRIAS: Trinta dias.        CLÁUSULA CENTÉSIMA DÉCIMA PRIMEIRA - ABONO: Um dia.\n\n"
        "Conforme a cláusula terceira, nada muda."
    )
    found = texts.document_clauses(one_text(spark, text)).orderBy("clause_idx").collect()
    assert [(r["clause_no"], r["title"]) for r in found] == [(110, "FÉRIAS"), (111, "ABONO")]


def test_wage_floors_and_raises_with_long_or_no_names(spark):
    job = "operador de máquinas " * 12
    text = f"PISO SALARIAL DE {job.strip()}: R$ 2.000,00 mensais. Piso salarial de R$ 1.500,00 por mês."
    found = texts.document_wage_floors(one_text(spark, text)).orderBy("floor_idx").collect()
    assert [(float(r["amount"]), r["occupation"]) for r in found] == [(2000.0, job.strip()), (1500.0, None)]
    raised = texts.document_pay_terms(one_text(spark, f"REAJUSTE {'de todos os salários ' * 8}: 5,5 %")).collect()
    assert any(5.5 == float(v) for r in raised for v in r if str(v).replace(".", "").isdigit())


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_ignore_daylight_saving(spark, new_york):
    times = [dt.datetime(2024, 3, 10, 1, 59, 59, 500_000), dt.datetime(2024, 3, 10, 3, 0)]
    rows = [(1, "SP", "1", i + 1, 1, t) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, "run_id long, uf string, tipo_codigo string, pagina int, attempt int, requested_at timestamp_ntz")
    assert [r["gap_s"] for r in crawl.request_pacing(log).orderBy("pagina").collect()] == [None, 3600.5]
    pages = log.withColumn("fetched_at", log["requested_at"]).withColumn("pagina", 3 - log["pagina"])
    assert crawl.late_pages(pages).first()["lag_s"] == 3600.5


def test_json_keeps_local_times(spark, new_york, small_root):
    rows = documents.merge_instruments(spark, small_root).limit(1)
    for second, text in (("02:30:00", "02:30:00"), ("02:30:00.5", "02:30:00.500000")):
        moved = rows.selectExpr("* except (coletado_em)", f"timestamp_ntz'2024-03-10 {second}' as coletado_em")
        assert f'"coletado_em":"2024-03-10T{text}"' in metadata_json(moved).first()["json"]


def test_streams_read_folder_tables_and_keep_unknown_types(spark, small_root, tmp_path):
    for name in os.listdir(small_root):
        if name != "listing_pages.parquet":
            os.symlink(os.path.join(small_root, name), tmp_path / name)
    pages = read_table(spark, small_root, "listing_pages").filter("uf = 'SP' and tipo_codigo in ('1', '2')")
    # Two codes that the type table lacks, in files of their own.
    pages = pages.replace({"1": "4", "2": "5"}, subset=["tipo_codigo"]).repartitionByRange(2, "tipo_codigo")
    pages.write.parquet(str(tmp_path / "listing_pages.parquet"))
    root = str(tmp_path)
    batch = documents.merge_instruments(spark, root)
    stream = streams.stream_ingest_archive(spark, root, f"{root}/out", "unknown_types")
    key = ["uf", "ano", "tipo", "safe_id", "run_id"]
    key = [c for c in key if c in batch.columns and c in stream.columns]
    assert sorted(map(tuple, stream.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))
    assert stream.count() > 0
    firsts = streams.stream_first_sightings(spark, root, f"{root}/firsts")
    assert firsts.count() == firsts.select("uf", "ano", "tipo", "safe_id").distinct().count() > 0

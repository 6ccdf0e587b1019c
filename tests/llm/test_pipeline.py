"""The corpus pipeline, stage by stage."""

import random
from pathlib import Path

import corpus_pipeline
from labourlake.llm import queries, toxicity
from labourlake.llm.common import stored, table
from labourlake.session import shared_dir


def test_stages_keep_columns_and_pack_what_is_left(spark, mid_root):
    docs = table(spark, mid_root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, mid_root), name)
        assert left.dtypes == docs.dtypes
        assert 0.75 * docs.count() < left.count() <= docs.count()
        assert left.join(docs, "doc_id", "left_anti").isEmpty()
        docs = left
    packed = corpus_pipeline.pack(spark, docs, mid_root)
    assert {i for r in packed.select("doc_ids").collect() for i in r["doc_ids"]} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_only_the_rejected_rows_of_shared_ids_go(spark, tmp_path, monkeypatch):
    def prose(seed):
        return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=300))

    def texts(docs):
        return sorted(r["text"] for r in docs.collect())

    # Made-up texts; a word more or less hardly moves the fingerprint of a long one.
    a, b, c, passage = prose(1), prose(2), prose(3), prose(4)
    schema = "doc_id long, text string"
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: toxicity.ToxicityModel({"vile": 20.0}, -10.0))
    docs = spark.createDataFrame([(None, "vile"), (None, a), (None, None), (1, "vile too"), (1, b)], schema)
    left = corpus_pipeline.drop_toxic(spark, docs, "")
    assert {r["text"] for r in left.collect()} == {a, b, None}

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, passage), (None, a), (1, f"x {passage}"), (1, b)], schema)
    assert texts(corpus_pipeline.drop_leaked(spark, docs, str(tmp_path))) == sorted([a, b])

    near = {text: f"{text} {text} {text} {text}" for text in (a, b, c)}
    docs = [(5, near[a]), (9, near[a] + " "), (5, near[b]), (3, near[b] + " "), (None, near[c]), (None, near[c] + " ")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(docs, schema), "")
    assert sorted(r["text"].strip() for r in left.collect()) == sorted(near.values())
    assert {r["doc_id"] for r in left.collect()} == {5, 3, None}


def test_only_the_result_stays_in_the_shared_folder(spark, small_root):
    written = Path(shared_dir(spark).removeprefix("file:")) / "labourlake"
    before = set(written.iterdir()) if written.exists() else set()
    packed = corpus_pipeline.run(spark, small_root)
    (left,) = set(written.iterdir()) - before
    assert left.name.startswith("packing")
    assert packed.count() > 0

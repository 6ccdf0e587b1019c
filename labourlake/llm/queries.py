"""The document jobs over a tables folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.llm import (
    exact_dedup,
    language,
    leaks,
    packing,
    repeats,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_rules,
    warc,
    whitening,
)
from labourlake.llm.common import table
from labourlake.session import fresh_output

# Host, path prefix and verdict of the rules for page addresses.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def fold(id_col: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words stand in a passage of ten words of the benchmark, and of which items."""
    found = leaks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words go because they stand in a passage of 35 words that occurs twice."""
    cut = repeats.remove_repeats(table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets in its text by kind and place."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id",
        count(secret_scan.ASSIGN).alias("n_assign"),
        count(secret_scan.ACCESS).alias("n_access"),
        count(secret_scan.HEX).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash over three-word shingles and its group of texts within two bits."""
    return simhash.near_duplicate_groups(table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's kind, payload length and digest."""
    path = fresh_output(spark, "archives")
    warc.write_pages(table(spark, root, "pages"), path)

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, "<urn:page:(.*)>", 1), F.lit("")).cast("long")

    return warc.read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its language, learnt from two of three folds."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language.identify_languages(docs, language.learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the longest rule that fits its address and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, root, "pages"), rules)


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which of equal texts stays and how many there are."""
    return exact_dedup.mark_duplicates(table(spark, root, "documents"))


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from ``docs`` and the labels of four of five folds."""
    learnt = fold("doc_id", 5) != 0
    return toxicity.learn_toxicity(docs.filter(learnt), table(spark, root, "labels").filter(learnt))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how likely its text is toxic."""
    docs = table(spark, root, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, root, docs))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of up to 4,096 tokens."""
    return packing.pack_sequences(packing.count_tokens(table(spark, root, "documents")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    found = token_counts.count_tokens(table(spark, root, "documents"))
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the four components with the most variance, scaled to variance one."""
    return whitening.whiten(table(spark, root, "embeddings"))

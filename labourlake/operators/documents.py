"""Documents: resolve links, index captured responses, attach them to records.

Payload bytes never cross a shuffle here: each response is hashed and sized
where it is scanned, and records are joined to that byte-free index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourlake.functions.columns import join_hot_split, sha256_hex
from labourlake.schemas import ROW_KEY

DEFAULT_ORIGIN = "https://www3.example.gov"

DOC_STATUSES = ["no_link", "bad_url", "not_captured", "fetch_error", "empty", "ok"]


def resolve_link(link, origin: str = DEFAULT_ORIGIN):
    """The URL a fetcher requests for a raw link: null for a missing or empty
    link, the origin prefixed to a link starting with ``/`` (so ``//cdn/x``
    too), any other link unchanged."""
    link = F.col(link) if isinstance(link, str) else link
    return (
        F.when(link.isNull() | (link == ""), F.lit(None).cast("string"))
        .when(link.startswith("/"), F.concat(F.lit(origin), link))
        .otherwise(link)
    )


def resolve_links(records: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Add ``url`` to each record, keeping ``link_pdf`` raw."""
    return records.withColumn("url", resolve_link("link_pdf", origin))


def document_checksums(blobs: DataFrame) -> DataFrame:
    """Byte-free index of captured responses: one row per (run_id, url).

    ``ok`` means a response with a status below 400 and a non-empty body;
    its SHA-256 is computed at the scan, before any shuffle.
    """
    n_bytes = F.length("content").cast("bigint")
    ok = F.col("status").isNotNull() & (F.col("status") < 400) & F.coalesce(n_bytes > 0, F.lit(False))
    indexed = blobs.select(
        "run_id",
        "url",
        "status",
        n_bytes.alias("n_bytes"),
        ok.alias("ok"),
        F.when(ok, sha256_hex(F.col("content"))).alias("pdf_sha256"),
    )
    # Rows equal in (run_id, url) are copies of one response.
    return indexed.dropDuplicates(["run_id", "url"])


def attach_documents(linked: DataFrame, checksums: DataFrame) -> DataFrame:
    """Pair each record with its captured document and label the outcome.

    ``linked`` holds records with ``url``. One left join to the byte-free
    index on (run_id, url); records are never lost. A record without a
    requestable URL (null or not http/https) joins on a key unique to the
    record that no URL can equal, so such records spread over all join
    partitions instead of gathering under one null key. Adds ``doc_status``,
    ``pdf_sha256`` and ``n_bytes`` (the last two only for ``ok``).
    """
    requestable = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    cols = linked.columns
    keyed = linked.withColumns(
        {
            "_requestable": F.coalesce(requestable, F.lit(False)),
            "_lookup": F.when(requestable, F.col("url")).otherwise(
                F.concat(F.lit("\u0000"), F.xxhash64(*cols).cast("string"))
            ),
        }
    )
    index = checksums.select(
        F.col("run_id").alias("_run"),
        F.col("url").alias("_url"),
        "status",
        "n_bytes",
        "pdf_sha256",
        F.lit(True).alias("_hit"),
    )
    joined = keyed.join(
        index,
        (keyed["run_id"] == index["_run"]) & (keyed["_lookup"] == index["_url"]) & keyed["_requestable"],
        "left",
    )
    status = (
        F.when(F.col("url").isNull(), "no_link")
        .when(~F.col("_requestable"), "bad_url")
        .when(F.col("_hit").isNull(), "not_captured")
        .when(F.col("status").isNull() | (F.col("status") >= 400), "fetch_error")
        .when(F.col("n_bytes").isNull() | (F.col("n_bytes") == 0), "empty")
        .otherwise("ok")
    )
    return joined.select(
        *[keyed[c] for c in cols],
        status.alias("doc_status"),
        F.when(status == "ok", F.col("pdf_sha256")).alias("pdf_sha256"),
        F.when(status == "ok", F.col("n_bytes")).alias("n_bytes"),
    )


def document_as_of(linked: DataFrame, checksums: DataFrame) -> DataFrame:
    """For each record, the latest good document of its URL up to its own run.

    ``linked`` holds records with ``url``. Runs are compared once per URL and
    run, not per record, so a URL that very many records share costs no more
    than its runs; its records are then joined apart from the others.
    """
    at = F.concat_ws(" ", "run_id", "url")
    asked = linked.filter("url is not null").groupBy("url", "run_id").agg(F.count("*").alias("n"))
    good = checksums.filter("ok").select("url", "run_id", F.struct(F.col("run_id").alias("doc_run_id"), "pdf_sha256", "n_bytes").alias("document"))
    up_to_now = Window.partitionBy("url").orderBy("run_id")  # includes rows of the same run
    known = asked.unionByName(good, allowMissingColumns=True).withColumn("document", F.max("document").over(up_to_now))
    found = known.filter("n is not null").select(at.alias("at"), "n", "document")
    records = linked.select(*ROW_KEY, "url", F.when(F.col("url").isNotNull(), at).alias("at"))
    joined = join_hot_split(records, found.select("at", "document"), "at", found.select("at", "n"), "left")
    return joined.select(*ROW_KEY, "url", "document.doc_run_id", "document.pdf_sha256", "document.n_bytes")

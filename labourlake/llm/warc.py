"""WARC archives: writing pages as records and reading records back from any split of a file.

A file is read in splits, and every line that starts with the record mark is a
candidate record. A header has no such line besides its first, so none is torn,
whatever its fields hold. Its header says where its successor must start. Following
these pointers from the start of the file keeps the real records; a mark inside
a payload is never pointed at. Candidates that follow each other form runs, so
pointer jumping only has to cross the few gaps between runs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourlake.llm.common import in_parts, stored

MARK = "WARC/1."
# Where files are cut. No two ends of it are equal, so the reader finds it at any place of its buffer.
CUT = f"\n{MARK}"
VERSION = "1"
BLANK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Header fields that records are written with and read by.
TYPE, ID, URI, REFERS_TO, DIGEST, LENGTH = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Refers-To",
    "WARC-Payload-Digest",
    "Content-Length",
)
# The length of the payload that a revisit stands for; an extension of the format.
FULL_LENGTH = "X-Payload-Length"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32: four digits for every five hexadecimal ones."""
    digits = []
    for part in range(8):
        value = F.conv(F.substring(F.sha1(data), part * 5 + 1, 5), 16, 10).cast("int")
        digits += [F.substr(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to new archives in the folder ``path``.

    The payload is the page's text in UTF-8; null is written as empty. Of
    equal payloads of at least ``least_bytes``, the page with the largest id
    is a response and the others are revisits of it. Rows that repeat this id
    are responses too, as a record can't revisit itself. Control characters
    and spaces of a URL are written as ``%20``.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    n_bytes = F.octet_length(body)
    digest = stored(pages.select(F.col(id_col).alias("id"), F.sha1(body).alias("sha1"), n_bytes.alias("n")), "page_digests")
    first = digest.filter(F.col("n") >= least_bytes).groupBy("sha1").agg(F.max("id").alias("first_id"), F.count("*").alias("copies"))
    first = stored(first.filter("copies > 1").drop("copies"), "repeated_pages")
    revisit = F.col("first_id").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("first_id"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def name_of(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    header = [
        F.lit(f"{MARK}{VERSION}\r\n"),
        F.when(revisit, F.lit(f"{TYPE}: revisit\r\n")).otherwise(F.lit(f"{TYPE}: response\r\n")),
        field(ID, name_of(F.col(id_col))),
        F.coalesce(field(URI, F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field(DIGEST, F.concat(F.lit("sha1:"), base32_sha1(body))),
        F.when(revisit, F.concat(field("WARC-Profile", REVISIT_PROFILE), field(REFERS_TO, name_of(F.col("first_id"))), field(FULL_LENGTH, n_bytes.cast("string")))).otherwise(F.lit("")),
        field("Content-Type", "text/html; charset=utf-8"),
        field(LENGTH, F.when(revisit, F.lit("0")).otherwise(n_bytes.cast("string"))),
        F.lit("\r\n"),
    ]
    placed = pages.select(id_col, url_col, html_col).join(first, F.sha1(body) == F.col("sha1"), "left")
    record = F.concat(*header, F.when(revisit, F.lit("")).otherwise(body))
    placed.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def parsed(chunk: bytes) -> dict | None:
    """The header fields of a chunk that follows a mark, and where its payload starts; None if it is no record."""
    end = chunk.find(b"\r\n\r\n")
    if end < 0 and chunk.endswith(b"\r\n\r"):  # the payload starts with a mark, and the cut took the line end before it
        end = len(chunk) - 3
    if end < 0 or chunk[1:3] != b"\r\n":
        return None
    lines = [line.partition(b":") for line in chunk[3:end].split(b"\r\n")]
    fields = {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}
    length = fields.get(LENGTH.lower(), "")
    return fields | {"body": end + 4, "length": int(length)} if length.isascii() and length.isdigit() else None


def chunks(spark: SparkSession, path: str) -> DataFrame:
    """The files in ``path``, cut at each line that starts with the mark: ``file, block, chunk`` in order.

    A chunk has the bytes after the mark, but a file's first chunk has the mark too.
    """
    cut = spark.read.option("lineSep", CUT).text(path)
    return cut.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("chunk"),
    )


CANDIDATE = (
    "file string, block long, after long, size long, record_type string, record_id string, target_uri string, "
    "refers_to string, stated_digest string, full_length long, body long, length long, payload_digest string"
)


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per chunk: how many bytes of its split stand before it, and what its header says if it has one."""
    names = [part.split()[0] for part in CANDIDATE.split(", ")]
    split, after = None, 0
    for batch in in_parts(batches):
        rows = []
        for file, block, chunk in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != split:
                split, after = (file, block), 0
            size = len(chunk) + len(CUT)
            if block == after == 0:
                chunk = chunk[len(MARK) :] if chunk.startswith(MARK.encode()) else b""
            row = dict.fromkeys(names) | {"file": file, "block": block, "after": after, "size": size}
            if fields := parsed(chunk):
                names_read = {"record_type": TYPE, "record_id": ID, "target_uri": URI, "refers_to": REFERS_TO, "stated_digest": DIGEST}
                row |= {name: fields.get(field.lower()) for name, field in names_read.items()}
                full = fields.get(FULL_LENGTH.lower(), "")
                row |= {"body": fields["body"], "length": fields["length"], "full_length": int(full) if full.isdigit() else None}
                payload = memoryview(chunk)[fields["body"] : fields["body"] + fields["length"]]
                if len(payload) == fields["length"]:
                    row["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            rows.append(row)
            after += size
        yield pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (part.split() for part in CANDIDATE.split(", "))])


def placed_chunks(found: DataFrame) -> DataFrame:
    """``found`` with ``at``, the place of each chunk's mark in its file."""
    sizes = found.groupBy("file", "block").agg(F.sum("size").alias("block_size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "block", F.coalesce(F.sum("block_size").over(before), F.lit(0)).alias("before"))
    # The sums lead to the bytes after a mark, but to the mark itself at the start of a file.
    return found.join(starts, ["file", "block"]).withColumn("at", F.greatest(F.col("before") + F.col("after") - len(MARK), F.lit(0))).drop("before", "after")


def reachable(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (``file, at, next``) that pointers reach from the start of their file."""
    order = Window.partitionBy("file").orderBy("at")
    breaks = F.coalesce((F.lag("next").over(order) != F.col("at")).cast("int"), F.lit(0))
    runs = stored(found.withColumn("break", breaks).withColumn("run", F.sum("break").over(order)).drop("break"), "record_runs")
    exits = runs.groupBy("file", "run").agg(F.max("next").alias("at"))
    hops = exits.withColumnRenamed("run", "source").join(runs.select("file", "at", "run"), ["file", "at"]).select("file", "source", F.col("run").alias("run"), F.col("at").alias("entry"))
    hops = stored(hops, "run_hops")
    reached = stored(runs.filter("at = 0").select("file", "run", F.col("at").alias("entry")), "reached_runs")
    while not hops.isEmpty():
        further = reached.select("file", F.col("run").alias("source")).join(hops, ["file", "source"]).select("file", "run", "entry")
        reached = stored(reached.union(further).distinct(), "reached_runs")
        second = hops.select("file", F.col("source").alias("run"), F.col("run").alias("target"), F.col("entry").alias("last"))
        hops = stored(hops.join(second, ["file", "run"]).select("file", "source", F.col("target").alias("run"), F.col("last").alias("entry")), "run_hops")
    return runs.join(reached, ["file", "run"]).filter("at >= entry").drop("run", "entry")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives in the folder ``path``.

    Returns ``file, at, next`` (bytes from the start of the file), ``record_type, record_id,
    target_uri, refers_to``, and ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32), both
    taken from the payload itself; a revisit has those that its header states for the full payload.
    """
    found = placed_chunks(stored(chunks(spark, path).mapInArrow(candidates, CANDIDATE), "record_marks"))
    found = found.filter("length is not null").withColumn("next", F.col("at") + len(MARK) + F.col("body") + F.col("length") + len(BLANK))
    records = stored(reachable(found), "records")
    torn = records.filter("payload_digest is null")
    if not torn.isEmpty():
        whole = read_payloads(spark, path, torn).select("file", "at", base32_sha1(F.col("payload")).alias("whole_digest"))
        records = records.join(whole, ["file", "at"], "left").withColumn("payload_digest", F.coalesce("payload_digest", "whole_digest"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "file",
        "at",
        "next",
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        F.when(revisit, F.col("full_length")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("stated_digest", "^sha1:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "body",
        "length",
    )


def read_payloads(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """``file, at, payload`` of some of the records that :func:`read_records` found, marks inside payloads included."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, after = None, 0
        for batch in in_parts(batches):
            places = []
            for file, block, chunk in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != split:
                    split, after = (file, block), 0
                places.append((after, len(chunk) + len(CUT)))
                after += places[-1][1]
            columns = [pa.array([p[i] for p in places], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "after", "size"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            payloads = []
            for at, parts, body, length in zip(*(batch.column(name).to_pylist() for name in ("at", "parts", "body", "length"))):
                start = body if at else body + len(MARK)
                payloads.append(CUT.encode().join(p["chunk"] for p in parts)[start : start + length])
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("at"), pa.array(payloads, pa.binary())], ["file", "at", "payload"])

    wanted = records.select("file", F.col("at").alias("record_at"), "next", "body", "length")
    parts = placed_chunks(chunks(spark, path).mapInArrow(numbered, "file string, block long, chunk binary, after long, size long"))
    # Wanted records and chunks in one order: each chunk belongs to the last record that starts at or before it.
    order = Window.partitionBy("file").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    span = F.struct("record_at", "next", "body", "length")
    marked = parts.select("file", "at", F.lit(None).cast(wanted.select(span.alias("s")).schema["s"].dataType).alias("record")).union(
        wanted.select("file", F.col("record_at").alias("at"), span.alias("record"))
    )
    owners = marked.withColumn("owner", F.last("record", ignorenulls=True).over(order)).filter("record is null and at < owner.next")
    return (
        parts.join(owners.select("file", "at", "owner"), ["file", "at"])
        .groupBy("file", F.col("owner.record_at").alias("at"), "owner.body", "owner.length")
        .agg(F.array_sort(F.collect_list(F.struct(parts["at"], "chunk"))).alias("parts"))
        .mapInArrow(joined, "file string, at long, payload binary")
    )

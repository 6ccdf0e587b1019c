"""The collection flow over one folder of captured tables, built lazily.

A :class:`Flow` names each stage of the flow once (parsed pages, kept pages,
records, document index, observations, current instruments) so jobs compose
them without re-deriving anything. Stages are lazy DataFrames; Spark plans
each job as a whole and reuses shared shuffles within it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labourlake.operators import archive, documents, extract
from labourlake.schemas import PAGE_KEY
from labourlake.sources.tables import listing_pages, read_table


class Flow:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pages: DataFrame | None = None,
        types: DataFrame | None = None,
        blobs: DataFrame | None = None,
        origin: str = documents.DEFAULT_ORIGIN,
        css_class: str = extract.DEFAULT_CLASS,
        min_cells: int = extract.MIN_CELLS,
        parsed: DataFrame | None = None,
        checksums: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self._pages = pages
        self._types = types
        self._blobs = blobs
        self._parsed = parsed
        self._checksums = checksums
        self.origin = origin
        self.css_class = css_class
        self.min_cells = min_cells

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def pages(self) -> DataFrame:
        """Usable listing rows, not yet de-duplicated (parsing comes first)."""
        if self._pages is not None:
            return self._pages
        return listing_pages(self.spark, self.root, distinct=False)

    @cached_property
    def types(self) -> DataFrame:
        return self._types if self._types is not None else self.table("instrument_types")

    @cached_property
    def blobs(self) -> DataFrame:
        return self._blobs if self._blobs is not None else self.table("blobs")

    @cached_property
    def parsed(self) -> DataFrame:
        """Distinct pages with their listings; given ones are not parsed again."""
        if self._parsed is not None:
            return self._parsed
        return extract.parse_pages(spread_over_cores(self.pages), self.css_class, self.min_cells)

    @cached_property
    def n_shards(self) -> int:
        return extract.shard_count(self.parsed)

    @cached_property
    def kept(self) -> DataFrame:
        return extract.kept_pages(self.parsed, self.n_shards)

    @cached_property
    def records(self) -> DataFrame:
        return extract.records_of(self.kept, self.types, self.min_cells)

    @cached_property
    def checksums(self) -> DataFrame:
        if self._checksums is not None:
            return self._checksums
        return documents.document_checksums(self.blobs)

    @cached_property
    def observations(self) -> DataFrame:
        return archive.observations(self.records, self.checksums, self.origin)

    @cached_property
    def instruments(self) -> DataFrame:
        return archive.merge_instruments(self.observations)

    @cached_property
    def document_store(self) -> DataFrame:
        """Each distinct stored document once: hash, size, bytes, references."""
        from labourlake.sinks.writers import document_store

        return document_store(self.observations, self.blobs)

    @cached_property
    def document_refs(self) -> DataFrame:
        """``(pdf_sha256, n)``: observations that stored each document, read
        from the kept document texts so no other pass over the flow is made."""
        from pyspark.sql import functions as F

        return self.document_texts.select("pdf_sha256", F.col("n_refs").alias("n"))

    @cached_property
    def document_texts(self) -> DataFrame:
        """Text of each stored document, kept (memory, spilling to disk) once
        computed: clause, wage and search jobs read it in several branches,
        and the text is far smaller than the bodies it comes from."""
        from pyspark import StorageLevel

        from labourlake.operators.texts import document_texts

        return document_texts(self.document_store).persist(StorageLevel.MEMORY_AND_DISK)


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many tasks as the cluster has cores.

    Parsing a page is the costliest step per row and runs in Python. A scan
    yields one task per file split, so a few large files (or one file with
    one row group) would parse on a few cores while the rest wait. When the
    scan has fewer partitions than the default parallelism, rows are spread
    round-robin first; a large input already has enough splits and is left
    as it is, with no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def captured_pages(spark: SparkSession, root: str, whole_runs: bool = False) -> DataFrame:
    """All captured pages with their ``source``: listing pages, plus pages
    resolved from request attempts that are not among them; with ``whole_runs``
    only those of runs without any listing page. Otherwise a listing page whose
    capture failed gives way to a successful attempt at the same page."""
    from pyspark.sql import functions as F

    from labourlake.operators.crawl import resolve_attempts

    listing = listing_pages(spark, root, distinct=False).withColumn("source", F.lit("listing_pages"))
    resolved = resolve_attempts(read_table(spark, root, "fetch_log")).select(
        "run_id", "uf", "tipo_codigo", "pagina", "fetched_at", "html", F.lit("fetch_log").alias("source")
    )
    if not whole_runs:
        fetched = resolved.filter("html is not null").select(*PAGE_KEY)
        failed = listing.filter("html is null").join(fetched, PAGE_KEY, "left_anti")
        listing = listing.filter("html is not null").unionByName(failed)
    listed = listing.select(*(["run_id"] if whole_runs else PAGE_KEY)).distinct()
    return listing.unionByName(resolved.join(listed, listed.columns, "left_anti"))

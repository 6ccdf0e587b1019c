"""Near duplicates by SimHash, searched in Gray order through a hierarchical index.

A fingerprint has 64 bits; two texts are linked when few bits differ. Distinct
fingerprints are dealt into buckets that agree on one of ``distance + 1``
blocks of bits, as any linked pair must. A bucket sorts its fingerprints by
Gray rank, so that neighbours share long bit patterns, and builds a tree whose
upper nodes hold the bits all their members have in common. A search adds up
the differences from the root down and drops a whole group as soon as its
common bits alone differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import in_parts, stored
from labourlake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Seed of the shingle hash.
SEED = 42

# Fingerprints that one task indexes together. A larger bucket is dealt again
# by the bits that its members need not share.
BUCKET_ROWS = 20_000

# Members of a leaf, and children of a node, of the index.
FANOUT = 16

ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: a bit is set if it is in over half the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z. A text of
    fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of each row; the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            values = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            column = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), column], ["doc_id", "text_hash", "fingerprint"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return docs.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the Gray code, where successive codes differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order; each node has the bits that all its members share."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        ones, zeros, self.levels = self.values, ~self.values, []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels.insert(0, (ones, zeros))

    def near(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions (query, member of ``values``) at most ``distance`` bits apart.

        Level by level, a query goes on only to nodes whose shared bits differ
        from it at most so often.
        """
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for ones, zeros in [*self.levels[1:], (self.values, ~self.values)]:
            query = np.repeat(query, FANOUT)
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = node < len(ones)
            query, node = query[inside], node[inside]
            value = queries[query]
            close = np.bitwise_count((~value & ones[node]) | (value & zeros[node])) <= distance
            query, node = query[close], node[close]
        return query, node


def bucket_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of one bucket: each to the first it can reach, not all pairs."""
    index = GrayIndex(values)
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for start in range(0, len(values), 256):
        queries, members = index.near(index.values[start : start + 256], distance)
        for a, b in zip((queries + start).tolist(), members.tolist()):
            if a < b and (a := find(a)) != (b := find(b)):
                root[max(a, b)] = min(a, b)
    roots = np.array([find(i) for i in range(len(values))], np.int64)
    linked = roots != np.arange(len(values))
    return index.values[linked], index.values[roots[linked]]


def block_masks(free: int, blocks: int) -> list[int]:
    """The set bits of ``free``, dealt to ``blocks`` masks of neighbouring bits."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(part) for part in (bits[len(bits) * i // blocks : len(bits) * (i + 1) // blocks] for i in range(blocks))]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints at most ``distance`` bits apart.

    A bucket agrees on the bits of ``shared``. One with too many members is
    dealt again by blocks of its free bits. As members are distinct, a bucket
    with few free bits is small, so this ends.
    """

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [bucket_links(np.asarray(v, np.int64).view(np.uint64), distance) for v in frame["members"]]
            for a, b in pairs:
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    buckets = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("shared"))
    masks, found = [0], None
    while masks:
        deeper = {m: [signed(m | part) for part in block_masks(~m & ALL_BITS, distance + 1)] for m in masks}
        options = F.create_map(*[F.lit(x) for m, parts in deeper.items() for x in (signed(m), parts)])
        dealt = stored(buckets.select("fingerprint", F.explode(options[F.col("shared")]).alias("shared")).distinct(), "buckets")
        key = ["shared", "value"]
        dealt = dealt.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("shared")))
        sizes = stored(dealt.groupBy(*key).count().filter(F.col("count") > 1), "bucket_sizes")
        large = sizes.filter((F.col("count") > bucket_rows) & (F.bit_count(F.bitwise_not("shared")) > distance + 1))
        fitting = sizes.join(large.select(*key), key, "left_anti").select(*key)
        members = dealt.join(fitting, key).groupBy(*key).agg(F.collect_list("fingerprint").alias("members"))
        links = stored(members.select("members").mapInPandas(linked, "a long, b long"), "near_links")
        found = links if found is None else found.union(links)
        masks = [row["shared"] & ALL_BITS for row in large.select("shared").distinct().collect()]
        buckets = dealt.join(large.select(*key), key, "left_semi").select("fingerprint", "shared")
    return found


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group.

    Texts are linked when their fingerprints differ in at most ``distance``
    bits, and a group is everything that links reach. ``component_id`` is its
    smallest id that is not null. Null, empty and blank texts have fingerprint
    zero. Other columns are ignored; an empty table gives an empty result.

    One text of each group is ``kept``: of those with the smallest id, or of
    all if no id is known, the one with the smallest hash. Rows that repeat
    both its id and its text are kept too.

    Returns ``doc_id, text_hash, fingerprint, component_id, kept``; the
    text's xxHash64, and the fingerprint as 16 hexadecimal digits.
    """
    hashed = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "simhashes")
    # Known ids come before null, the smallest first.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min(place).alias("least")), "distinct_simhashes")
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    placed = stored(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
        ),
        "simhash_groups",
    )
    least = placed.groupBy("root").agg(F.min("least").alias("first"))
    groups = placed.join(least, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("kept_hash"))
    return hashed.join(groups, "fingerprint").select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_hash"))).alias("kept"),
    )

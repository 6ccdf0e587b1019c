"""Removes passages that also stand elsewhere, in the same document or another.

Seed: each window of words is anchored at the smallest hash of its short word
sequences, so equal windows have equal anchors at the same place. Neighbouring
windows mostly share their anchor and form one stretch. Documents meet on
anchors that occur more than once.

Extend: a whole stretch that occurs twice repeats in all its windows, which
settles the inside of copies with one row per anchor. Only stretches whose
anchor repeats but which differ somewhere are compared window by window.
Overlapping repeated windows then merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import Kept, in_parts, stored

# Words of a window: the shortest repeat that is removed.
WINDOW = 35

# Words of the hashed sequences that anchor a window.
GRAM = 8

# An odd factor, which has an inverse for 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@Kept
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base`` as 64-bit numbers."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hashes:
    """Hashes of any run of words of one text, from running sums."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        bits = max(16, self.n.bit_length())
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, bits)[: self.n], dtype=np.uint64)))
        self.scale = powers(INVERSE, bits)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.scale[starts]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest value of each ``width`` neighbours stands."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        span += step
    return best


def stretches(words: list[bytes], window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first and last start, hash of the anchor, hash of all their words."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(words)
    at = np.arange(len(words) - gram + 1)
    grams = hashes.of(at, at + gram)
    anchors = sliding_argmin(grams, window - gram + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.concatenate((first[1:], [len(anchors)])) - 1
    return first, last, grams[anchors[first]].view(np.int64), hashes.of(first, last + window).view(np.int64)


def per_document(batch: pa.RecordBatch, rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """The arrays of each document's row below each other, with its key."""
    source = pa.array(np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows]))
    keys = [batch.column(name).take(source) for name in ("doc_id", "text_hash")]
    columns = [pa.array(np.concatenate([r[i] for r in rows]).astype(np.int64)) for i in range(len(names))]
    return pa.RecordBatch.from_arrays([*keys, *columns], ["doc_id", "text_hash", *names])


def seeds(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc_id, text_hash, first, last, anchor, stretch`` of all stretches of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = [stretches((text or "").encode().split(), window, gram) for text in batch.column("text").to_pylist()]
            if rows:
                yield per_document(batch, rows, ["first", "last", "anchor", "stretch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(found, f"doc_id {kind}, text_hash long, first long, last long, anchor long, stretch long")


def window_rows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_hash, start, anchor, passage``: every window of the listed stretches, by its hash."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, listed in zip(batch.column("text").to_pylist(), batch.column("listed").to_pylist()):
                hashes = Hashes(text.encode().split())
                sizes = [s["last"] - s["first"] + 1 for s in listed]
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in listed])
                anchors = np.repeat([s["anchor"] for s in listed], sizes)
                rows.append((starts, anchors, hashes.of(starts, starts + window).view(np.int64)))
            if rows:
                yield per_document(batch, rows, ["start", "anchor", "passage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(spread, f"doc_id {kind}, text_hash long, start long, anchor long, passage long")


def without(text: str | None, repeats: list[dict] | None, window: int) -> tuple[int, int, str]:
    """The number of words, of those in ``repeats`` (first and last start of windows), and the other words."""
    words = (text or "").encode().split()
    change = np.zeros(len(words) + 1, np.int64)
    for r in repeats or ():
        change[r["first"]] += 1
        change[r["last"] + window] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()]).decode()


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """One row per row of ``docs``: its text without passages of ``window`` words or more that stand elsewhere too.

    Words are parted by ASCII white space and compared as they are. Every
    occurrence goes, the first too; repeats are judged on the texts as given.
    Null and empty texts have no words. A repeated row repeats all its
    windows. Other columns are ignored.

    Returns ``doc_id, n_words, n_removed, text``, the kept words joined by one space.
    """
    key, text = ["doc_id", "text_hash"], F.col(text_col)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_hash"), text.alias("text"))
    found = stored(seeds(docs, window, gram), "stretches")
    # Stored, so that the join deals both sides itself and can split an anchor that very many documents share.
    again = stored(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated_anchors")
    shared = stored(found.join(again, "anchor", "left_semi"), "shared_stretches")

    place = F.struct("doc_id", "text_hash", "first", "last")
    kinds = stored(shared.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(place).alias("at")), "stretch_kinds")
    whole = shared.join(kinds.filter("n > 1"), ["anchor", "stretch"], "left_semi").select(*key, "first", "last")

    # One stretch of each kind stands for all; a single one may still share some of its windows.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    mixed = stored(mixed.select("anchor"), "mixed_anchors")
    listed = (
        kinds.join(mixed, "anchor", "left_semi")
        .groupBy("at.doc_id", "at.text_hash")
        .agg(F.collect_list(F.struct("at.first", "at.last", "anchor")).alias("listed"))
    )
    partly = stored(window_rows(same_document(docs.dropDuplicates(key), listed, "inner"), window), "compared_windows")
    twice = stored(partly.groupBy("anchor", "passage").count().filter("count > 1"), "repeated_windows")
    partly = partly.join(twice, ["anchor", "passage"], "left_semi").select(*key, F.col("start").alias("first"), F.col("start").alias("last"))

    repeats = whole.union(partly).groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, places = batch.column("text").to_pylist(), batch.column("repeats").to_pylist()
            n_words, n_removed, kept = zip(*[without(t, r, window) for t, r in zip(texts, places)]) if texts else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return same_document(docs, stored(repeats, "repeats"), "left").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, text string"
    )


def same_document(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """``docs`` with the last column of ``other`` for the same id, null or not, and text."""
    other = other.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash"))
    return docs.join(other, same, how).drop("other_id", "other_hash")

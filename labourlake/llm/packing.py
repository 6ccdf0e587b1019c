"""Packs documents into training sequences of several permitted lengths.

Each document is cut into pieces no longer than the longest sequence. Pieces
are placed longest first, each where it leaves the least room. Where no open
sequence has room, the length is opened that costs least for each token it can
expect to hold. In the end each sequence shrinks to the smallest permitted
length that holds its content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import in_parts, stored
from labourlake.llm.tokens import encoding, read_vocabulary

# Permitted sequence lengths in tokens, and what a sequence costs besides its length.
LENGTHS = (512, 1024, 2048, 4096)
SEQUENCE_COST = 64

# Pieces that one task packs together, on average. More would hardly fill sequences better.
TASK_PIECES = 20_000


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` per row of ``docs``: tokens of the whole text and the end mark that follows it.

    A null or empty text has the end mark alone.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes = [len(encoding(vocabulary).encode_ordinary(text or "")) + 1 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and the length of each sequence.

    ``sizes`` are in falling order and at most the largest of ``lengths``.
    """
    longest = max(lengths)
    below = np.cumsum(np.bincount(sizes, minlength=longest + 1) * np.arange(longest + 1)).tolist()
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms, open_room, placed, used = 0, 0, [], []  # bit r of rooms is set if a sequence has room for r tokens
    room_of: list[int] = []
    for size in sizes:
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            # What is still to come and fits beside this piece, less what open sequences can take.
            expected = {n: min(n, size + max(0, below[min(n - size, size)] - open_room)) for n in lengths if n >= size}
            room = min(expected, key=lambda n: ((n + SEQUENCE_COST) / expected[n], n))
            chosen = len(used)
            used.append(0)
            room_of.append(room)
            open_room += room
        left = room - size
        open_room -= size
        used[chosen] += size
        room_of[chosen] = left
        placed.append(chosen)
        if left:
            open_by_room[left].append(chosen)
            rooms |= 1 << left
    return placed, [min(n for n in lengths if n >= total) for total in used]


def pack_sequences(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Pack the documents of ``sizes`` (``doc_id, n_tokens``), none left out.

    A document longer than the longest sequence is cut into pieces of that
    length and a rest. One of no tokens takes no room but is still placed.
    Repeated rows are packed as often as they occur.

    Returns one row per sequence: ``sequence_id, length, n_tokens, doc_ids`` and
    ``pieces``, an array of ``doc_id, start, n_tokens`` in the order of the sequence.
    """
    longest = max(lengths)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = sizes.select("doc_id", F.explode(starts).alias("start"), F.col("n_tokens").alias("total"))
    n_tokens = F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("n_tokens")
    # Ids may be null or repeat, so pieces are dealt to tasks by their row.
    pieces = stored(pieces.select("doc_id", "start", n_tokens, F.monotonically_increasing_id().alias("row")), "pieces")
    tasks = pieces.count() // task_pieces + 1
    kind = sizes.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [batch for batch in batches if batch.num_rows]
        if not received:
            return
        found = pa.Table.from_batches(received).sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed, chosen = best_fit(found["n_tokens"].to_pylist(), lengths)
        order = np.argsort(placed, kind="stable")
        rows = found.take(pa.array(order)).combine_chunks()
        ends = np.cumsum(np.bincount(placed, minlength=len(chosen)))
        offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
        columns = [rows[name].combine_chunks() for name in ("doc_id", "start", "n_tokens")]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["doc_id", "start", "n_tokens"]))
        yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), listed], ["length", "pieces"])

    rows = f"length long, pieces array<struct<doc_id {kind}, start long, n_tokens long>>"
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "start", "row"), F.lit(tasks))).repartitionByRange(tasks, "task").drop("task", "row")
    sequences = dealt.mapInArrow(packed, rows)
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"),
        "length",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["n_tokens"]).alias("n_tokens"),
        F.array_distinct("pieces.doc_id").alias("doc_ids"),
        "pieces",
    )

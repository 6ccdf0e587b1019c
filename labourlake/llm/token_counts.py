"""Counts the tokens of whole texts under a tokenizer file.

Texts are split wherever a new word begins anyway. The parts that a task
hasn't met yet are encoded in batches of about equal size, and each text adds
up its parts. Only the counts leave the Python workers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labourlake.llm.common import in_parts

TOKENIZER = "word_bpe_49k.json"

# UTF-8 bytes that are encoded together.
BATCH_BYTES = 1 << 18

# Parts whose counts a task remembers before it starts anew.
KNOWN_PARTS = 1_000_000

# The place before a single space or line break between words; no token reaches over it.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n]\S)")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content, by default of :data:`TOKENIZER` in the folder that TOKENIZER_DIR names.

    It is read on the driver, so tasks need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def batches_of(parts: Iterable[str]) -> Iterator[list[str]]:
    """``parts`` in batches of about :data:`BATCH_BYTES`."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part.encode())
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: bytes and tokens of its whole text.

    Tokens are those that the tokenizer's library finds by default, special
    strings inside texts included, without added begin or end marks,
    truncation or padding. A null or empty text has none. Ids may be null or
    repeat, each row counts for itself, an empty table gives no row, and other
    columns are ignored. Texts of any length are counted whole, in parts.

    Returns ``doc_id, n_bytes, n_tokens``.
    """
    content = read_tokenizer(tokenizer_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for batch in in_parts(batches):
            texts = pc.fill_null(batch.column("text"), "")
            split = [BOUNDARY.split(text) for text in texts.to_pylist()]
            if len(known) > KNOWN_PARTS:
                known.clear()
            for parts in batches_of({part for text in split for part in text} - known.keys()):
                known.update(zip(parts, map(len, tokenizer.encode_batch_fast(parts, add_special_tokens=False))))
            n_tokens = pa.array([sum(map(known.__getitem__, text)) for text in split], pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")

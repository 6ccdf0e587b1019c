"""Finds secrets in texts: by the form of known kinds, and by how badly random strings compress into tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import in_parts
from labourlake.llm.tokens import encoding, read_vocabulary

# Kinds of secrets, in the order in which spans of one start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

# Strings of this form are tested for randomness.
OPAQUE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")

# Ordinary text has more characters per token; random strings have fewer.
MAX_CHARS_PER_TOKEN = 2.0

# Letters and digits tested together, so that words beside a random string don't hide it.
WINDOW = 20

# Digests (MD5, SHA-1, SHA-2) and UUIDs are known not to be secrets by themselves.
KNOWN = re.compile(
    r"[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    # Dates with or without a time.
    r"|(19|20)[0-9]{2}([/_-][0-9]{2}){2}([T/_-]+[0-9]{2}([/_-][0-9]{2}){0,2}([/_-][0-9]+)?Z?)?"
)

# Groups of letters or digits with separators between them. The separators of
# identifiers and paths take many tokens, so only the groups are judged.
GROUPS = re.compile(r"[+/=_-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/=_-]+|$))+")


def is_random(text: str, vocabulary: bytes) -> bool:
    """Whether a string without spaces, or a part of it, has few characters per token and it is no digest, UUID or date."""
    if KNOWN.fullmatch(text):
        return False
    tokens = encoding(vocabulary).encode_ordinary(text)
    if len(text) < MAX_CHARS_PER_TOKEN * len(tokens) and not GROUPS.fullmatch(text):
        return True
    parts = encoding(vocabulary).decode_tokens_bytes(tokens)
    sizes = np.array([len(part) for part in parts if part.isalnum()], np.int64)
    # Tokens up to each letter or digit; one that a window cuts counts by its share.
    before = np.concatenate(([0], np.cumsum(np.repeat(1 / sizes, sizes))))
    n = min(WINDOW, len(before) - 1)
    return n > 0 and bool(((before[n:] - before[: len(before) - n]) * MAX_CHARS_PER_TOKEN > n + 1e-6).any())


def find_spans(text: str | None, vocabulary: bytes) -> list[tuple[int, int, int]]:
    """Start, place of the kind in :data:`KINDS` and end of each secret, in order."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    spans += [(m.start(), 3, m.end()) for m in OPAQUE.finditer(text) if is_random(m[0], vocabulary)]
    return sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the secrets in its text.

    Kinds: ``assign`` (a value set for a password, secret, token or API key),
    ``access`` (access key ids), ``hex`` (long hexadecimal runs) and ``random``
    (strings with few characters per token of the vocabulary). Spans of
    different kinds may overlap. Null counts as empty; other columns are ignored.

    Returns ``doc_id, spans``, an array of ``kind, start, end`` in characters,
    ``end`` exclusive.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text, vocabulary)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scanned, f"doc_id {kind}, spans array<struct<kind string, start long, end long>>")

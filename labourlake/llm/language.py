"""Language identification by compression.

A sample of each language becomes a dictionary for the zstandard compressor. A
text belongs to the language whose dictionary makes it smallest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import Kept, in_parts

# Passages sampled per language, on average, and bytes of a dictionary. These bound what the driver reads.
SAMPLE_PASSAGES = 400
DICTIONARY_BYTES = 112 << 10

# Characters of a passage. Texts are sampled by passage, from any part of them, so that no long text fills a dictionary.
PASSAGE_CHARS = 2_000

LEVEL = 3

# Case, digits and signs say little about a language, so texts are compared without them.
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"

# The second-best language must need at least this share of bytes more, or the decision is marked as narrow.
LEAST_MARGIN = 0.01


def letters(text: str | None) -> bytes:
    """The words of ``text`` in lower case with one space between them; empty if it has no letter."""
    text = text or ""
    # Words of numerals such as "²½" or "Ⅳ" have no letter.
    return NO_LETTERS.sub(" ", text.lower()).strip().encode() if any(map(str.isalpha, text)) else b""


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of ``labelled``, from a sample of about :data:`SAMPLE_PASSAGES` passages each.

    Rows without text or language are left out.
    """
    cut = F.regexp_extract_all(F.col(text_col), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    passages = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.explode(cut).alias("text"))
    # Copies count once, as the sample has them once.
    distinct = passages.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PASSAGES / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = passages.filter(place < share[F.col("lang")]).distinct()
    texts: dict[str, list[tuple[int, bytes]]] = {lang: [] for lang in sizes}
    for row in sample.withColumn("order", F.xxhash64("text", F.lit(1))).collect():
        texts[row["lang"]].append((row["order"], letters(row["text"])))
    # In the order of a hash, so that what fits into a dictionary stands for the whole sample.
    return {lang: b" ".join(text for _, text in sorted(found))[:DICTIONARY_BYTES] for lang, found in sorted(texts.items()) if found}


@Kept
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for lang, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        found.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)))
    return found


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, bool]:
    """The language, a score from 0 to 1 and whether the decision was narrow."""
    data = letters(text)
    if not data or not dictionaries:
        return UNKNOWN, 0.0, True
    sizes = sorted((len(c.compress(data)), lang) for lang, c in compressors(dictionaries))
    best = sizes[0][0]
    score = 1 / sum(math.exp(min(0, best - size)) for size, _ in sizes)
    narrow = len(sizes) > 1 and sizes[1][0] - best < LEAST_MARGIN * best
    return sizes[0][1], score, narrow


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the language of its whole text.

    ``dictionaries`` are those of :func:`learn_languages`. A null text, and one
    without any letter, is ``und`` with score 0. Of languages that compress a
    text equally well, the first by name is taken. ``rejected`` marks ``und``
    and decisions with a narrow margin. Other columns are ignored.

    Returns ``doc_id, lang_pred, score, rejected``.
    """
    known = tuple(sorted(dictionaries.items()))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [identify(text, known) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double, rejected boolean")

"""Test passages that training documents repeat, found by winnowed fingerprints.

Both sides keep, of each window of words, the smallest hash of its short word
sequences. Equal windows keep equal hashes, so a join on them finds every
shared window. A hit is then extended: all windows around it are compared word
by word with the test passages, and every word of an equal window counts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlake.functions.columns import join_small
from labourlake.llm.common import stored

# Consecutive words that count as a shared passage.
WINDOW = 10

# Words of a hashed sequence. A window holds WINDOW - GRAM + 1 of them; few
# keep the generated code small enough for the JVM to compile.
GRAM = 8

# ASCII characters that part words: all but digits and letters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def word_list(text: Column) -> Column:
    """Lower-case words: runs of ASCII digits and letters and of all characters beyond ASCII. Null has none."""
    spaced = F.translate(text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def fingerprint_rows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Each window of ``words``: its ``start``, from 1, and the smallest hash of its ``gram``-word sequences."""
    n = F.size("words")
    starts = F.when(n >= window, F.sequence(F.lit(1), n - (window - 1)))
    grams = [F.hash(F.slice("words", F.col("start") + i, gram)) for i in range(window - gram + 1)]
    return (
        texts.select("*", F.explode_outer(starts).alias("start"))
        .filter("start is not null")
        .select("*", F.least(*grams).alias("hash"))
    )


def windows(tests: DataFrame, window: int) -> DataFrame:
    """``passage, n, item_ids``: each distinct window of the test items, or whole item of fewer words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        tests.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window).alias("part"))
        .groupBy(F.array_join("part", " ").alias("passage"))
        .agg(F.first(F.size("part")).alias("n"), F.collect_set("item_id").alias("item_ids"))
    )


def find_leaks(
    docs: DataFrame,
    tests: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
) -> DataFrame:
    """One row per row of ``docs``: how many of its words stand in a passage of ``tests``.

    A passage is ``window`` consecutive words of a test item, or a whole item
    of fewer. A null or empty text has no words, on either side. Items without
    an id count for the hits but not in ``item_ids``. Other columns are
    ignored; an empty ``tests`` hits nothing.

    Returns ``doc_id, text_hash, n_words, n_hit, item_ids``; the text's xxHash64
    tells rows of one id apart.
    """
    tests = stored(tests.select(F.col(item_col).alias("item_id"), word_list(F.col(item_text_col)).alias("words")), "test_words")
    passages = stored(windows(tests, window), "test_passages")
    prints = stored(fingerprint_rows(tests, window, gram).select("hash").distinct(), "test_fingerprints")

    key = ["doc_id", "text_hash"]
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), word_list(text).alias("words"))

    candidates = join_small(
        fingerprint_rows(docs, window, gram), prints, "hash", "left_semi", row_bound=prints.count()
    ).select(*key, "start", F.array_join(F.slice("words", F.col("start"), window), " ").alias("passage"))
    short = passages.filter(F.col("n") < window)
    if not short.isEmpty():
        candidates = candidates.unionByName(short_candidates(docs, short, key))
    # Stored, so that passages are only made for windows whose hash was found.
    candidates = stored(candidates, "leak_candidates")

    covered = F.transform("hits", lambda hit: F.sequence(hit["start"], hit["start"] + hit["n"] - 1))
    hits = (
        join_small(candidates, passages, "passage", "inner", row_bound=passages.count())
        .groupBy(*key)
        .agg(F.collect_set(F.struct("start", "n")).alias("hits"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_hash").alias("hit_hash"),
            F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"),
            "item_ids",
        )
    )
    hits = stored(hits, "leaks")
    counted = docs.select(*key, F.size("words").cast("long").alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        *key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)).alias("item_ids"),
    )


def short_candidates(docs: DataFrame, short: DataFrame, key: list[str]) -> DataFrame:
    """Where documents may hold a whole short item: wherever they have its longest word."""
    word = F.split("passage", " ")
    anchors = stored(
        short.select("n", F.array_max(F.transform(word, lambda w, i: F.struct(F.char_length(w).alias("length"), w.alias("word"), i.alias("offset")))).alias("anchor"))
        .select("n", "anchor.word", "anchor.offset")
        .distinct(),
        "short_items",
    )
    start = F.col("i") - F.col("offset") + 1
    return (
        join_small(docs.select("*", F.posexplode("words").alias("i", "word")), anchors, "word", "inner", row_bound=anchors.count())
        .select(*key, start.alias("start"), "n", "words")
        .filter((F.col("start") >= 1) & (F.col("start") + F.col("n") - 1 <= F.size("words")))
        .select(*key, "start", F.array_join(F.slice("words", F.greatest("start", F.lit(1)), F.col("n")), " ").alias("passage"))
    )

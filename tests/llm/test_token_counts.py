"""Token counts against the library's own, text by text."""

import random

from tokenizers import Tokenizer

from labourlake.llm import token_counts
from labourlake.llm.common import table


def test_counts_equal_the_library(spark, small_root, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 500)
    monkeypatch.setattr(token_counts, "KNOWN_PARTS", 1_000)
    tokenizer = Tokenizer.from_str(token_counts.read_tokenizer())
    rng = random.Random(1)
    parts = ["it's", "Ωmega", "ΑΣ", "<|endoftext|>", "12a", "é", "́", "\n\n", " ", "\t", " ", "!?", "日本語", "😀", "İ", "\x1c", "\x85"]
    odd = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.choice([3, 50, 60_000]))) for _ in range(12)]
    texts = [None, "", " ", "a" * 200_000, *odd, *odd[:2]]
    docs = spark.createDataFrame([(None if i % 5 == 0 else i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    given = table(spark, small_root, "documents")
    for rows in (docs, given):
        want = []
        for row in rows.select("doc_id", "text").collect():
            text = row["text"] or ""
            want.append((row["doc_id"], len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)))
        assert sorted(map(tuple, token_counts.count_tokens(rows).collect()), key=repr) == sorted(want, key=repr)
    assert token_counts.count_tokens(docs.limit(0)).isEmpty()


def test_texts_are_split_between_words():
    assert token_counts.BOUNDARY.split("one two  three\nfour ") == ["one", " two  three", "\nfour "]

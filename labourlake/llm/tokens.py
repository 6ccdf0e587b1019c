"""Token counts under a byte-pair vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os

import tiktoken

from labourlake.llm.common import Kept

# The split pattern that the vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content, by default of :data:`VOCABULARY` in the folder that TOKENIZER_DIR names.

    It is read on the driver, so tasks get the content and need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@Kept
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, built once per process."""
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

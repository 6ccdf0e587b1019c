"""Toxic texts, learnt from confirmed toxic examples and unlabelled text.

A linear classifier over words is fitted by non-negative positive-unlabelled
learning: the risk on clean text is estimated from unlabelled text less the
share that toxic text must have in it (the class prior), and never falls below
zero.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import in_parts, stored

WORD = re.compile(r"\w+")

# Bounds of the training sample, on average, and of the vocabulary.
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 16_000
VOCABULARY_WORDS = 20_000

# A word counts if so many toxic examples have it.
LEAST_EXAMPLES = 5

# Beginnings of words that are features too, so that unseen forms of a word count.
STEMS = (5, 7)

STEPS = 400
RATE = 0.05

# Strength of the penalty on weights, divided by the number of toxic examples.
RIDGE = 0.2


@dataclass
class ToxicityModel:
    """Weights of words and stems, and the bias of a logistic score."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(word, 0.0) for word in words_of(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of ``text``, and the stems of longer ones, marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({f"{word[:n]}-" for word in words if len(word) > n} for n in STEMS))


def sample_share(rows: int, n: int) -> float:
    return min(1.0, rows / n) if n else 1.0


def word_sets(docs: DataFrame) -> DataFrame:
    """``row, toxic, words`` of the sampled documents."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [sorted(words_of(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    return docs.select("toxic", "text").mapInArrow(listed, "toxic boolean, words array<string>").withColumn(
        "row", F.monotonically_increasing_id()
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Fit a model from the labels 1 of ``labels`` and unlabelled texts of ``docs``.

    The class prior is the share of labels 1 among all labels. About
    :data:`TOXIC_ROWS` toxic and :data:`UNLABELLED_ROWS` unlabelled texts are
    used. Without toxic examples every text scores near 0.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(toxic_col).alias("toxic")).filter("doc_id is not null and toxic is not null")
    counts = labels.agg(F.count("*").alias("n"), F.sum((F.col("toxic") == 1).cast("long")).alias("toxic")).first()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not counts["toxic"]:
        return ToxicityModel({}, -10.0)

    def sampled(df: DataFrame, share: float, seed: int) -> DataFrame:
        return df.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)

    toxic_ids = sampled(labels.filter("toxic = 1").select("doc_id").distinct(), sample_share(TOXIC_ROWS, counts["toxic"]), 1)
    toxic = docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), "text")
    rest = sampled(docs, sample_share(UNLABELLED_ROWS, docs.count()), 2).select(F.lit(False).alias("toxic"), "text")
    sample = stored(word_sets(toxic.union(rest)), "toxicity_sample")

    words = (
        sample.filter("toxic")
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= LEAST_EXAMPLES)
        .orderBy(F.desc("count"), "word")
        .limit(VOCABULARY_WORDS)
    )
    vocabulary = [row["word"] for row in words.collect()]
    known = sample.sparkSession.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word string, feature int")
    cells = sample.select("row", F.explode("words").alias("word")).join(F.broadcast(known), "word").select("row", "feature").toArrow()
    rows = sample.select("row", "toxic").toArrow()
    row_ids, is_toxic = rows["row"].to_numpy(), rows["toxic"].to_numpy()
    order = np.argsort(row_ids)
    places = np.searchsorted(row_ids[order], cells["row"].to_numpy())
    weights, bias = fit(places, cells["feature"].to_numpy(), is_toxic[order].astype(bool), len(vocabulary), counts["toxic"] / counts["n"])
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weights) if x}, bias)


def fit(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, n_features: int, prior: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    ``rows`` and ``features`` list which row has which word.
    """
    n_toxic, n_rest = max(1, toxic.sum()), max(1, (~toxic).sum())
    weights = np.zeros(n_features + 1)
    weights[-1] = math.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        total = np.bincount(rows, weights[features], minlength=len(toxic)) + weights[-1]
        as_toxic = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        softplus = np.logaddexp(0, total)
        clean_risk = softplus[~toxic].sum() / n_rest - prior * softplus[toxic].sum() / n_toxic
        slope = np.where(toxic, -prior * as_toxic / n_toxic, as_toxic / n_rest)
        if clean_risk >= 0:
            slope[toxic] += prior * (as_toxic[toxic] - 1) / n_toxic
        else:
            slope = -slope
        gradient = np.append(np.bincount(features, slope[rows], minlength=n_features), slope.sum())
        gradient[:-1] += RIDGE / n_toxic * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` per row of ``docs``: how likely its whole text is toxic, from 0 to 1.

    Null and empty texts have no words and get the score of the bias alone.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            scores = pa.array([model.score(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose whole text scores below ``least``.

    Each row is judged where it is read, so neither ids nor a join are needed.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array([model.score(text) < least for text in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)

"""Tell conventions (CCT), agreements (ACT) and amendments (ADITIVO) apart.

The label is the type the registry was asked for when the instrument was
listed. Features are the words of the parties text and of the document text:
lower-cased word tokens, hashed into a fixed-size vector of word presence
(0 or 1). A multinomial logistic regression is fitted with Spark ML, whose
optimiser aggregates gradients over partitions, so training scales with the
executors, not the driver. Presence features left unscaled worked better on
held-out instruments than TF-IDF weights or standardised features: a rare
but decisive word such as "aditivo" keeps its full weight.

One instrument in five, chosen by a hash of its archive key, is held out of
training; every instrument, held out or not, gets a prediction, so the
held-out rows measure accuracy on instruments the model never saw. Rows of an
unknown type are scored but never trained on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.functions.columns import join_hot_split
from labourlake.schemas import ARCHIVE_KEY

LABELS = ["CCT", "ACT", "ADITIVO"]
HOLDOUT_FOLDS = 5
# Hashed word buckets: the gradient of each optimiser step has 3 x this many
# numbers, so it is kept moderate; collisions cost little accuracy here.
NUM_FEATURES = 1 << 16


def labelled_texts(instruments: DataFrame, texts: DataFrame) -> DataFrame:
    """Current instruments with their parties and document text (empty when
    none), numeric label and held-out flag. ``texts`` has one row per
    ``pdf_sha256`` with ``text`` and ``n_refs``; a document carried by very
    many instruments is joined by broadcast."""
    docs = texts.select("pdf_sha256", F.col("text").alias("doc_text"))
    refs = texts.select("pdf_sha256", F.col("n_refs").alias("n"))
    carriers = instruments.select(*ARCHIVE_KEY, "id_mediador", "partes", "pdf_sha256")
    joined = join_hot_split(carriers, docs, "pdf_sha256", refs, "left")
    fold = F.pmod(F.xxhash64(*ARCHIVE_KEY), F.lit(HOLDOUT_FOLDS))
    label = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("tipo")) - 1
    return joined.select(
        *ARCHIVE_KEY,
        "id_mediador",
        F.concat_ws(" ", F.coalesce("partes", F.lit("")), F.coalesce("doc_text", F.lit(""))).alias("features_text"),
        F.when(label >= 0, label.cast("double")).alias("label"),
        (fold == 0).alias("held_out"),
    )


def type_pipeline(reg_param: float = 0.001, max_iter: int = 30) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="features_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
            LogisticRegression(
                family="multinomial", regParam=reg_param, maxIter=max_iter, standardization=False
            ),
        ]
    )


def classify_types(instruments: DataFrame, texts: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on the labelled instruments not held out and score all of them.

    Returns the archive key, ``id_mediador``, ``predicted_tipo``,
    ``probability`` (of the predicted type), ``held_out`` and ``correct``
    (null for an unknown type). With ``model_path`` the fitted pipeline is
    saved there, so new instruments can be scored without training again.
    """
    data = labelled_texts(instruments, texts).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(~F.col("held_out") & F.col("label").isNotNull())
    model = type_pipeline().fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    names = F.array(*[F.lit(x) for x in LABELS])
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(
        *ARCHIVE_KEY,
        "id_mediador",
        predicted.alias("predicted_tipo"),
        F.array_max(vector_to_array("probability")).alias("probability"),
        "held_out",
        F.when(F.col("label").isNotNull(), predicted == F.col("tipo")).alias("correct"),
    )

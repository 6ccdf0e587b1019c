"""Rank clauses of all documents against a free-text question.

Clauses and question are compared as bags of character trigrams of their
accent-folded, lower-cased words, weighted by TF-IDF and scored by cosine
similarity. Trigrams match words across inflections ("salário", "salarial")
and spelling with or without accents, which plain word matching misses.

Everything is built-in Spark: trigrams come from ``sequence`` and
``substring``, weights from two aggregations, and the score from one join
with the question's trigrams. Normalised text uses 27 symbols, so there are
at most 27**3 distinct trigrams; the per-trigram document frequencies are
broadcast behind that bound, and hot trigrams never gather in one task.
The top ``k`` is the report itself: Spark keeps a per-partition top ``k``
and merges them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourlake.operators.texts import ACCENTED, PLAIN, fold_accents

DEFAULT_QUESTION = "qual é o piso salarial mensal da categoria?"

# Related terms of collective agreements, keyed by accent-folded lower-case
# word: a question naming one also looks for the others, so "aumento" finds
# raise clauses titled "reajuste" although the words share no trigram.
RELATED_TERMS = {
    "piso": ["salário", "salarial", "remuneração", "mínimo"],
    "salario": ["piso", "salarial", "remuneração", "vencimento"],
    "salarios": ["piso", "salarial", "remuneração", "vencimento"],
    "remuneracao": ["salário", "piso", "vencimento"],
    "minimo": ["piso"],
    "aumento": ["reajuste", "correção"],
    "reajuste": ["aumento", "correção", "índice"],
    "correcao": ["reajuste", "aumento"],
    "ferias": ["descanso", "repouso"],
    "jornada": ["horas", "horário", "expediente"],
    "extra": ["extraordinárias", "adicional", "suplementar"],
    "extras": ["extraordinárias", "adicional", "suplementar"],
    "vigencia": ["prazo", "validade", "período"],
    "validade": ["vigência", "prazo"],
    "prazo": ["vigência", "validade"],
    "beneficio": ["auxílio", "vale", "benefícios"],
    "alimentacao": ["refeição", "vale", "alimentação"],
    "refeicao": ["alimentação", "vale"],
    "transporte": ["vale", "deslocamento"],
    "saude": ["médica", "assistência", "plano"],
    "demissao": ["rescisão", "dispensa", "desligamento"],
    "rescisao": ["demissão", "dispensa", "desligamento"],
    "contribuicao": ["desconto", "mensalidade", "assistencial"],
    "estabilidade": ["garantia", "emprego"],
}
TOP_K = 20
# Letters a-z and the space: the alphabet of normalised text. Digits are left
# out: amounts and dates say nothing about what a clause is about.
ALPHABET_SIZE = 27
MAX_TRIGRAMS = ALPHABET_SIZE**3


def normalised(text):
    """Accent-folded, lower-case words of the alphabet, padded with one space."""
    words = F.regexp_replace(F.lower(fold_accents(text)), "[^a-z]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def distinct_wordings(clauses: DataFrame) -> DataFrame:
    """One clause for each wording, with ``n_clauses`` that share it.

    Case, accents, digits and signs don't count, so a template clause that
    only differs in its amounts is listed once.
    """
    place = F.struct("pdf_sha256", "clause_idx")
    return (
        clauses.groupBy(F.xxhash64(normalised(F.concat_ws(" ", "title", "body"))).alias("wording"))
        .agg(F.min_by(F.struct(*clauses.columns), place).alias("clause"), F.count(F.lit(1)).alias("n_clauses"))
        .select("clause.*", "n_clauses")
    )


def expand_question(question: str) -> str:
    """The question followed by the related terms of each of its words."""
    folded = question.lower().translate(str.maketrans(ACCENTED.lower(), PLAIN.lower()))
    words = "".join(ch if "a" <= ch <= "z" else " " for ch in folded).split()
    extra = [term for w in words for term in RELATED_TERMS.get(w, [])]
    return " ".join([question, *extra])


def trigram_counts(df: DataFrame, key: list[str], text: str) -> DataFrame:
    """``key + (gram, tf)``: how often each trigram occurs in each text."""
    padded = df.select(*key, normalised(F.col(text)).alias("_t")).filter(F.length("_t") >= 3)
    grams = padded.select(
        *key, F.explode(F.transform(F.sequence(F.lit(1), F.length("_t") - 2), lambda i: F.substring("_t", i, 3))).alias("gram")
    )
    return grams.groupBy(*key, "gram").agg(F.count(F.lit(1)).alias("tf"))


def _weight(tf, idf):
    return (F.lit(1.0) + F.log(tf)) * idf


def rank_clauses(clauses: DataFrame, question: str = DEFAULT_QUESTION, k: int = TOP_K) -> DataFrame:
    """Top ``k`` clauses for ``question`` by TF-IDF cosine over character
    trigrams; the question is first expanded with related terms.

    ``clauses`` has ``pdf_sha256``, ``clause_idx``, ``title`` and ``body``.
    Returns them with ``score`` (cosine, 0 to 1) and ``rank`` (1-based).
    """
    spark: SparkSession = clauses.sparkSession
    key = ["pdf_sha256", "clause_idx"]
    docs = clauses.select(*key, F.concat_ws(" ", "title", "body").alias("_text"))
    tf = trigram_counts(docs, key, "_text").persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = docs.count()
    df = tf.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("gram", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    # At most MAX_TRIGRAMS rows: a proven bound, so the table is broadcast.
    weighted = tf.join(F.broadcast(idf), "gram").select(*key, "gram", _weight(F.col("tf"), F.col("idf")).alias("w"))
    norms = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))

    expanded = expand_question(question)
    q = trigram_counts(spark.createDataFrame([(expanded,)], "question string"), [], "question")
    q_idf = q.join(F.broadcast(idf), "gram", "left").select(
        "gram", _weight(F.col("tf"), F.coalesce("idf", F.log(F.lit(1.0) + n_docs) + 1.0)).alias("qw")
    )
    q_norm = q_idf.agg(F.sqrt(F.sum(F.col("qw") * F.col("qw")))).first()[0] or 1.0

    dots = weighted.join(F.broadcast(q_idf), "gram").groupBy(*key).agg(F.sum(F.col("w") * F.col("qw")).alias("dot"))
    scored = dots.join(norms, key).select(*key, (F.col("dot") / (F.col("norm") * F.lit(q_norm))).alias("score"))
    top = scored.orderBy(F.desc("score"), *key).limit(k)
    # The window sees only the k rows of the report.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), *key)))
    return ranked.join(clauses, key).select("rank", "score", *key, *[c for c in clauses.columns if c not in key])


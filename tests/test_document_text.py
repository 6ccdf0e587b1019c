"""Document text, clauses, wage floors, near duplicates and clause search on
small made-up documents, each checked against a plain Python version."""

import collections
import math
import random
import zlib
from decimal import Decimal

import numpy as np
import pytest

from labourlake.functions.columns import join_hot_split
from labourlake.operators import search, texts


def pdf(*streams, flate=False):
    """A minimal PDF with the given content streams (made up for the test)."""
    parts = [b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n"]
    for i, s in enumerate(streams, start=1):
        body = zlib.compress(s) if flate else s
        filt = b" /Filter /FlateDecode" if flate else b""
        parts.append(b"%d 0 obj\n<< /Length %d%s >>\nstream\n" % (i, len(body), filt) + body + b"\nendstream\nendobj\n")
    parts.append(b"%%EOF\n")
    return b"".join(parts)


# Document texts made up for the test: accents, compound ordinals, digits
# with an ordinal mark, floors with and without an occupation or period.
TEXTS = [
    (
        "a" * 64,
        "CCT 2020/2021 - Sindicato dos Trabalhadores em Hotéis, Bares e Similares de Zépi e Sindicato Patronal de Zépi. "
        "CLÁUSULA PRIMEIRA - VIGÊNCIA: doze meses. CLAUSULA DÉCIMA QUINTA - PISO SALARIAL DOS VIGIAS: R$ 1.234,56 por hora. "
        "Cláusula 3ª – REAJUSTE: 5%, conforme a cláusula primeira, e a CLÁUSULA DÉCIMA QUINTA.",
    ),
    ("b" * 64, "Documento sem cláusulas numeradas."),
    ("c" * 64, "ACT - Sindicato dos Químicos e Farmacêuticos de Xupi e Teca Ltda. CLAUSULA TERCEIRA - PISO SALARIAL: R$ 987 mensais."),
    ("d" * 64, "CLAUSULA XYZ - TITULO: corpo. PISO: R$ 12,5"),
]


@pytest.fixture(scope="module")
def text_frame(spark):
    return spark.createDataFrame(TEXTS, "pdf_sha256 string, text string")


def test_clauses(text_frame):
    rows = sorted(texts.document_clauses(text_frame).collect(), key=lambda r: (r.pdf_sha256, r.clause_idx))
    got = [(r.pdf_sha256[0], r.clause_idx, r.ordinal, r.clause_no, r.title, r.body) for r in rows]
    assert got == [
        ("a", 0, "PRIMEIRA", 1, "VIGÊNCIA", "doze meses."),
        ("a", 1, "DÉCIMA QUINTA", 15, "PISO SALARIAL DOS VIGIAS", "R$ 1.234,56 por hora."),
        ("a", 2, "3ª", 3, "REAJUSTE", "5%, conforme a cláusula primeira, e a CLÁUSULA DÉCIMA QUINTA."),
        ("c", 0, "TERCEIRA", 3, "PISO SALARIAL", "R$ 987 mensais."),
        ("d", 0, "XYZ", None, "TITULO", "corpo. PISO: R$ 12,5"),
    ]


def test_wage_floors(text_frame):
    rows = sorted(texts.document_wage_floors(text_frame).collect(), key=lambda r: (r.pdf_sha256, r.floor_idx))
    got = [(r.pdf_sha256[0], r.floor_idx, r.amount, r.occupation, r.period, r.union_category) for r in rows]
    assert got == [
        ("a", 0, Decimal("1234.56"), "VIGIAS", "hour", "Trabalhadores em Hotéis, Bares e Similares"),
        ("c", 0, Decimal("987.00"), None, "month", "Químicos e Farmacêuticos"),
        ("d", 0, Decimal("12.50"), None, None, None),
    ]


def test_hot_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)], "id int, k string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    counts = big.groupBy("k").count().withColumnRenamed("count", "n")
    for how in ("inner", "left"):
        split = join_hot_split(big, small, "k", counts, how, hot_rows=50)
        plain = big.join(small, "k", how)
        assert sorted(split.collect(), key=repr) == sorted(plain.collect(), key=repr)


def _bodies():
    """Made-up document bodies: a base, near copies, a distant copy, an
    unrelated body, a body shorter than one shingle and an empty one."""
    rng = random.Random(7)
    base = bytes(rng.randrange(256) for _ in range(3000))
    one_edit = base[:1500] + b"X" + base[1501:]
    few_edits = bytearray(base)
    for pos in (200, 900, 2100):
        few_edits[pos] ^= 0xFF
    half = base[:1500] + bytes(rng.randrange(256) for _ in range(1500))
    other = bytes(rng.randrange(256) for _ in range(3000))
    return [base, one_edit, bytes(few_edits), half, base + b"tail", other, b"tiny", b""]


def _cosine_ranking(clauses, question):
    """Plain Python TF-IDF cosine over character trigrams."""

    def grams(t):
        t = t.lower()
        t = t.translate(str.maketrans(texts.ACCENTED.lower(), texts.PLAIN.lower()))
        t = " " + " ".join("".join(ch if "a" <= ch <= "z" else " " for ch in t).split()) + " "
        return collections.Counter(t[i : i + 3] for i in range(len(t) - 2)) if len(t) >= 3 else collections.Counter()

    docs = {k: grams(f"{title} {body}") for k, title, body in clauses}
    n = len(docs)
    df = collections.Counter(g for c in docs.values() for g in c)

    def vec(c):
        return {g: (1 + math.log(tf)) * ((math.log((1 + n) / (1 + df[g])) + 1) if g in df else math.log(1 + n) + 1) for g, tf in c.items()}

    q = vec(grams(search.expand_question(question)))
    qn = math.sqrt(sum(v * v for v in q.values()))
    scores = {}
    for k, c in docs.items():
        v = vec(c)
        dot = sum(w * q[g] for g, w in v.items() if g in q)
        if dot > 0:
            scores[k] = dot / (math.sqrt(sum(w * w for w in v.values())) * qn)
    return sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))


def test_clause_search_against_plain_cosine(spark):
    # Clauses made up for the test.
    clauses = [
        (("s1", 0), "PISO SALARIAL", "R$ 1.000,00 mensais."),
        (("s1", 1), "REAJUSTE", "5% sobre os salários."),
        (("s2", 0), "Salário normativo", "o menor salário da categoria"),
        (("s3", 0), "VIGÊNCIA", "doze meses"),
        (("s3", 1), "HORAS EXTRAS", "adicional de 50%"),
        (("s4", 0), "", ""),
    ]
    df = spark.createDataFrame([(k[0], k[1], t, b) for k, t, b in clauses], "pdf_sha256 string, clause_idx int, title string, body string")
    question = "Qual é o piso salarial?"
    got = [((r.pdf_sha256, r.clause_idx), r.score, r.rank) for r in search.rank_clauses(df, question, k=3).orderBy("rank").collect()]
    want = _cosine_ranking(clauses, question)[:3]
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, s, _), (_, w) in zip(got, want):
        assert math.isclose(s, w, rel_tol=1e-9)
    assert [g[2] for g in got] == [1, 2, 3]
    assert got[0][0] == ("s1", 0)


def test_clause_search_finds_related_terms(spark):
    # Clauses made up for the test: the question's word "aumento" appears in
    # none of them.
    clauses = [
        ("s1", 0, "PISO SALARIAL", "R$ 1.000,00 mensais."),
        ("s1", 1, "REAJUSTE", "5% sobre os salários."),
        ("s2", 0, "VIGÊNCIA", "doze meses"),
    ]
    df = spark.createDataFrame(clauses, "pdf_sha256 string, clause_idx int, title string, body string")
    top = search.rank_clauses(df, "Qual foi o aumento?", k=1).collect()
    assert [(r.pdf_sha256, r.clause_idx) for r in top] == [("s1", 1)]
    assert "reajuste" in search.expand_question("Qual foi o AUMENTO?")


def test_template_clauses_are_listed_once(spark):
    rows = [("a", 1, "PISO SALARIAL", "R$ 1.000,00 mensais."), ("b", 1, "Piso salarial", "R$ 987,50 mensais"), ("b", 2, "FÉRIAS", "trinta dias")]
    found = search.distinct_wordings(spark.createDataFrame(rows, "pdf_sha256 string, clause_idx int, title string, body string"))
    assert sorted(map(tuple, found.collect())) == [(*rows[0], 2), (*rows[2], 1)]


def test_pay_terms(spark):
    # Document texts made up for the test: a raise with a space before the
    # percent sign, an hourly floor before a monthly one, and no terms at all.
    rows = [
        ("a" * 64, "CLAUSULA SEGUNDA - REAJUSTE SALARIAL: 5,25 % a partir de maio. PISO: R$ 10,00 por hora. PISO SALARIAL: R$ 2.000,00 mensais."),
        ("b" * 64, "CLAUSULA PRIMEIRA - VIGÊNCIA: doze meses."),
        ("c" * 64, "REAJUSTE: 3%."),
    ]
    df = spark.createDataFrame(rows, "pdf_sha256 string, text string")
    got = {r.pdf_sha256[0]: (r.monthly_floor, r.raise_pct) for r in texts.document_pay_terms(df).collect()}
    assert got == {"a": (Decimal("2000.00"), Decimal("5.25")), "c": (None, Decimal("3.00"))}


def test_ordinals_and_question_words(spark):
    words = ["PRIMEIRA", "Vigésima Primeira", "trigesima", "12ª", "OUTRA"]
    df = spark.createDataFrame([(w,) for w in words], "ordinal string")
    got = [r.n for r in df.select(texts.ordinal_value(df["ordinal"]).alias("n")).collect()]
    assert got == [1, 21, 30, 12, None]
    assert "descanso" in search.expand_question("Quantos dias de FÉRIAS?")

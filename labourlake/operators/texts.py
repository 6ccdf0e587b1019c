"""Document text and what is read from it: clauses and wage floors.

Text is extracted once per distinct stored document (keyed by SHA-256), and
clauses and wage floors are parsed once per document with built-in regular
expressions. Only then are they joined to the current instruments that carry
the document; a document shared by very many instruments (a placeholder
body) is joined by broadcast so its instruments do not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlake.functions.columns import join_hot_split
from labourlake.functions.pdf_text import document_text_column
from labourlake.schemas import ARCHIVE_KEY

# Accented capitals and small letters and their plain forms, for matching
# words written with or without accents.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc"

# Portuguese feminine ordinals (a clause, "cláusula", is feminine) and their
# values; compound ordinals add up, as in DÉCIMA QUINTA = 15.
ORDINALS = {
    "PRIMEIRA": 1,
    "SEGUNDA": 2,
    "TERCEIRA": 3,
    "QUARTA": 4,
    "QUINTA": 5,
    "SEXTA": 6,
    "SETIMA": 7,
    "OITAVA": 8,
    "NONA": 9,
    "DECIMA": 10,
    "VIGESIMA": 20,
    "TRIGESIMA": 30,
    "QUADRAGESIMA": 40,
    "QUINQUAGESIMA": 50,
    "SEXAGESIMA": 60,
    "SEPTUAGESIMA": 70,
    "SETUAGESIMA": 70,
    "OCTOGESIMA": 80,
    "NONAGESIMA": 90,
    "CENTESIMA": 100,
    "UNICA": 1,
}

# An ordinal word, with or without accents.
_VOWELS = {"A": "[AÁÂ]", "E": "[EÉÊ]", "I": "[IÍ]", "O": "[OÓÔ]", "U": "[UÚ]"}
ORDINAL_WORD = "(?:" + "|".join("".join(_VOWELS.get(c, c) for c in word) for word in ORDINALS) + ")"
# The number of a clause: digits with an optional ordinal mark, ordinal words,
# or one or two other words.
_CLAUSE_NUMBER = (
    r"(?:[0-9]+\s*[ºªoa°]?|" + ORDINAL_WORD + r"(?:\s+" + ORDINAL_WORD + r")*|[A-ZÀ-Ýa-zà-ý]+(?:\s+[A-ZÀ-Ýa-zà-ý]+)?)"
)
# Start of a clause heading: at the start of the text, of a line or of a
# sentence, the word CLÁUSULA (any case, accent optional), its number and a
# dash, colon or full stop. A reference inside a sentence ("conforme a
# cláusula terceira, ...") does not start a clause.
CLAUSE_START = (
    r"(?iu)(\A|\n\s*|[.;:!?]\s+)"
    r"(?=CL[AÁ]USULA\s+" + _CLAUSE_NUMBER + r"\s*[-–—.:])"
)
# Marks the cut before a heading; texts are cleared of it first.
_CUT = "\x1e"
# A clause: heading word, its number, the separator, the title up to a colon,
# new line or full stop, and the body.
CLAUSE_SHAPE = (
    r"(?isu)^CL[AÁ]USULA\s+(" + _CLAUSE_NUMBER + r")"
    r"\s*[-–—.:]\s*([^:\n]*?)\s*(?::|\n|\.(?:\s|$))\s*(.*?)\s*$"
)

_AMOUNT = r"[0-9]{1,3}(?:\.[0-9]{3})+(?:,[0-9]{1,2})?|[0-9]+(?:,[0-9]{1,2})?"
# How a period starts in lower case without accents, and its name.
PERIODS = {
    "month": "mensa(?:l|is)|por mes|ao mes",
    "fortnight": "por quinzena|quinzena(?:l|is)",
    "week": "por semana|semana(?:l|is)",
    "day": "por dia|diari[oa]s?",
    "hour": "por hora|horari[oa]s?",
}
# Wage floors are stated from the word PISO to the end of the sentence, after an optional heading, parted by semicolons.
FLOOR_SENTENCE = r"(?iu)\bPISO\b.*?(?=\.(?:\s|$)|$)"
FLOOR_HEADING = r"(?iu)^PISO(?:\s+SALARIAL)?\s*[:\-–]\s*"
# One floor: "piso de <occupation> é de R$ ...", "<occupation>: R$ ..." or "R$ ... para <occupation>".
WAGE_FLOOR = (
    r"(?iu)^\s*(?:(?:O\s+)?PISO(?:\s+SALARIAL)?\s*)?"
    r"(?:(?:(?:É|SERÁ)\s+)?(?:DE\s+)?"
    r"|(?:(?:DE|DO|DA|DOS|DAS|PARA(?:\s+[OA]S?)?)\s+)?([^\s,:;][^:;]*?)\s*(?:[:\-–]|\s(?:É|SERÁ)\s+DE)\s*)"
    r"R\$\s*(" + _AMOUNT + r")(?![0-9])(?:\s+(" + "|".join(PERIODS.values()).replace("mes", "m[eê]s").replace("diari", "di[aá]ri").replace("horari", "hor[aá]ri") + r"))?"
    r"(?:\s+PARA\s+(.+?)(?=\s+CL[AÁ]USULA\s|$))?"
)
# What a floor for everyone names in place of an occupation.
EVERYONE = r"(?iu)^tod[oa]s\b"
# A raise: REAJUSTE, up to a colon, and a percentage with a decimal comma.
RAISE = r"(?iu)REAJUSTE[^:\n]*:\s*([0-9]{1,3}(?:,[0-9]{1,2})?)\s*%"

# The category a union stands for: "Sindicato dos <category> de <Place>".
# The place is one or more capitalised words; when another party follows
# ("... de <Place> e <party>") the category runs to the last such place, so
# "Químicos e Farmacêuticos" or "Hotéis, Bares e Similares" stay whole.
_PLACE = r"\p{Lu}[^\s.,;]*(?:\s+(?:d[aeo]s?\s+)?\p{Lu}[^\s.,;]*)*"
UNION_CATEGORY = r"(?u)Sindicato\s+(?:dos|das|de|do|da)\s+([^.;]+)\s+(?:de|do|da|em|no|na)\s+" + _PLACE + r"\s+e\s+"
UNION_CATEGORY_ALONE = r"(?u)Sindicato\s+(?:dos|das|de|do|da)\s+([^.;]+?)\s+(?:de|do|da|em|no|na)\s+" + _PLACE + r"(?=[\s.,;]|$)"


def fold_accents(c):
    return F.translate(c, ACCENTED, PLAIN)


def document_texts(store: DataFrame) -> DataFrame:
    """Readable text of each distinct stored document.

    ``store`` has one row per ``pdf_sha256`` with ``content`` (the document
    store). Returns ``pdf_sha256``, ``n_bytes``, ``n_refs`` (when present),
    ``kind`` (pdf, html or other), ``text``, ``n_streams`` and ``n_blocks``.
    """
    keep = [c for c in ("pdf_sha256", "n_bytes", "n_refs") if c in store.columns]
    parsed = store.select(*keep, document_text_column(F.col("content")).alias("_t"))
    return parsed.select(*keep, "_t.kind", "_t.text", "_t.n_streams", "_t.n_blocks")


def ordinal_value(ordinal):
    """Number of a clause from its ordinal: digits as written, or the sum of
    the ordinal words; null when a word is not an ordinal."""
    words = F.split(F.upper(fold_accents(F.trim(ordinal))), r"\s+")
    table = F.create_map(*[x for k, v in ORDINALS.items() for x in (F.lit(k), F.lit(v))])
    summed = F.aggregate(
        F.transform(words, lambda w: F.try_element_at(table, w)), F.lit(0), lambda acc, x: acc + x
    )
    digits = F.regexp_extract(ordinal, r"^\s*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int")).otherwise(summed)


def document_clauses(texts: DataFrame) -> DataFrame:
    """Numbered clauses of each document: one row per clause heading.

    The text is cut before every ``CLÁUSULA`` heading; each piece gives the
    clause's ordinal as written, its number, its title and its body. Text
    before the first heading is not a clause; a heading whose number is not
    an ordinal keeps the ordinal as written and a null number.
    """
    marked = F.regexp_replace(F.translate("text", _CUT, " "), CLAUSE_START, "$1" + _CUT)
    pieces = texts.filter(F.col("text").isNotNull()).select(
        "pdf_sha256", F.posexplode(F.split(marked, _CUT)).alias("_pos", "_piece")
    )
    heads = pieces.filter(F.col("_piece").rlike(r"(?iu)^CL[AÁ]USULA\s+" + _CLAUSE_NUMBER + r"\s*[-–—.:]"))
    shaped = heads.select(
        "pdf_sha256",
        "_pos",
        F.trim(F.regexp_extract("_piece", CLAUSE_SHAPE, 1)).alias("ordinal"),
        F.regexp_extract("_piece", CLAUSE_SHAPE, 2).alias("title"),
        F.regexp_extract("_piece", CLAUSE_SHAPE, 3).alias("body"),
        F.trim("_piece").alias("_raw"),
    )
    parsed = shaped.withColumn("clause_no", ordinal_value(F.col("ordinal")))
    ok = F.col("ordinal") != ""
    w = Window.partitionBy("pdf_sha256").orderBy("_pos")
    return parsed.select(
        "pdf_sha256",
        (F.row_number().over(w) - 1).cast("int").alias("clause_idx"),
        F.when(ok, F.col("ordinal")).alias("ordinal"),
        "clause_no",
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.col("body")).otherwise(F.col("_raw")).alias("body"),
    )


def wage_floors(text) -> Column:
    """The wage floors that a text states, in order: an array of ``amount`` in
    reais, ``occupation`` and ``period``, null where none is named, and
    ``matched_text``."""
    sentences = F.regexp_extract_all(F.regexp_replace(text, r"\s+", " "), F.lit(FLOOR_SENTENCE), F.lit(0))
    stated = F.flatten(F.transform(sentences, lambda s: F.split(F.regexp_replace(s, FLOOR_HEADING, ""), ";")))

    def floor(item: Column) -> Column:
        def part(i: int) -> Column:
            return F.nullif(F.trim(F.regexp_extract(item, WAGE_FLOOR, i)), F.lit(""))

        named = F.coalesce(part(1), part(4))
        amount = F.translate(part(2), ",.", ".").try_cast("decimal(14,2)")
        said = F.lower(fold_accents(part(3)))
        period = F.coalesce(*[F.when(said.rlike(f"^(?:{form})"), name) for name, form in PERIODS.items()])
        return F.struct(
            amount.alias("amount"),
            F.when(~named.rlike(EVERYONE), named).alias("occupation"),
            period.alias("period"),
            F.trim(F.regexp_extract(item, WAGE_FLOOR, 0)).alias("matched_text"),
        )

    return F.transform(F.filter(stated, lambda item: item.rlike(WAGE_FLOOR)), floor)


def document_wage_floors(texts: DataFrame) -> DataFrame:
    """Wage floors stated in each document: amount in reais, occupation when
    the clause names one, the period it is paid for, and the category of the
    first union named in the text."""
    category = F.coalesce(
        F.nullif(F.regexp_extract("text", UNION_CATEGORY, 1), F.lit("")),
        F.nullif(F.regexp_extract("text", UNION_CATEGORY_ALONE, 1), F.lit("")),
    )
    found = texts.filter(F.col("text").isNotNull()).select(
        "pdf_sha256", category.alias("union_category"), F.posexplode(wage_floors(F.col("text"))).alias("floor_idx", "floor")
    )
    return found.select(
        "pdf_sha256",
        "floor_idx",
        "floor.amount",
        F.lit("BRL").alias("currency"),
        "floor.occupation",
        "floor.period",
        "union_category",
        "floor.matched_text",
    )


def per_instrument(instruments: DataFrame, per_document: DataFrame, refs: DataFrame) -> DataFrame:
    """Rows read from documents, placed on each current instrument carrying
    the document. ``refs`` is ``(pdf_sha256, n)``, references per document,
    used to split off hot documents."""
    carriers = instruments.filter(F.col("pdf_sha256").isNotNull()).select(*ARCHIVE_KEY, "id_mediador", "pdf_sha256")
    return join_hot_split(carriers, per_document, "pdf_sha256", refs, "inner")


def clause_catalog(placed_clauses: DataFrame) -> DataFrame:
    """Per state, type and clause title: how many current instruments carry a
    clause of that title, and in how many distinct documents.

    ``placed_clauses`` are clauses placed on instruments (archive key,
    ``pdf_sha256``, ``title``). Titles are compared accent-folded, upper-cased
    and with white space collapsed; the most frequent spelling is shown.
    """
    titled = placed_clauses.filter(F.col("title").isNotNull() & (F.trim("title") != "")).select(
        "uf",
        "tipo",
        "safe_id",
        "ano",
        "pdf_sha256",
        "title",
        F.upper(F.regexp_replace(fold_accents(F.trim("title")), r"\s+", " ")).alias("title_key"),
    )
    spellings = (
        titled.groupBy("uf", "tipo", "title_key", "title")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("uf", "tipo", "title_key")
        .agg(F.max_by("title", F.struct("_n", F.col("title"))).alias("title"))
    )
    counts = titled.groupBy("uf", "tipo", "title_key").agg(
        F.count_distinct("ano", "safe_id").alias("n_instruments"),
        F.count_distinct("pdf_sha256").alias("n_documents"),
    )
    return counts.join(spellings, ["uf", "tipo", "title_key"]).select(
        "uf", "tipo", "title_key", "title", "n_instruments", "n_documents"
    )


def document_pay_terms(texts: DataFrame) -> DataFrame:
    """Per document: the first monthly wage floor and the first raise
    percentage it states (null when it states none)."""
    floors = document_wage_floors(texts).filter(F.col("period") == "month")
    first_floor = floors.groupBy("pdf_sha256").agg(F.min_by("amount", "floor_idx").alias("monthly_floor"))
    raise_text = F.regexp_extract("text", RAISE, 1)
    raises = texts.filter(F.col("text").isNotNull()).select(
        "pdf_sha256",
        F.replace(F.nullif(raise_text, F.lit("")), F.lit(","), F.lit(".")).try_cast("decimal(5,2)").alias("raise_pct"),
    )
    return raises.join(first_floor, "pdf_sha256", "left").filter(
        F.col("raise_pct").isNotNull() | F.col("monthly_floor").isNotNull()
    )


def wage_floor_stats(placed_terms: DataFrame) -> DataFrame:
    """Per state, type and registration year: instruments stating a monthly
    wage floor, its minimum, exact median and maximum, and the exact median
    raise percentage. ``placed_terms`` are pay terms placed on instruments.

    Medians are exact (the mean of the two middle values for an even count);
    the aggregate keeps one count per distinct value of a group, and amounts
    repeat, so even a group holding much of the data stays small.
    """
    return placed_terms.groupBy("uf", "tipo", "ano").agg(
        F.count("monthly_floor").alias("n_with_floor"),
        F.min("monthly_floor").alias("min_floor"),
        F.median("monthly_floor").cast("decimal(14,2)").alias("median_floor"),
        F.max("monthly_floor").alias("max_floor"),
        F.count("raise_pct").alias("n_with_raise"),
        F.median("raise_pct").cast("decimal(5,2)").alias("median_raise_pct"),
    )

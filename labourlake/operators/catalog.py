"""Typed views and catalogue analytics over current instruments.

Dates stay text in the archive, as the registry shows them; these operators
read them strictly as ``dd/MM/yyyy`` calendar dates where a typed value is
needed, and leave the raw text alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlake.functions.columns import strict_date
from labourlake.schemas import ARCHIVE_KEY

DATE_FIELDS = [
    ("reg_date", "data_registro"),
    ("sign_date", "data_assinatura"),
    ("valid_from", "vigencia_inicio"),
    ("valid_to", "vigencia_fim"),
]

# Unicode white space, as Python's str.strip() removes it.
_WS = r"[\s\x{1c}-\x{1f}\x{85}]"
_STRIP = f"(?U)^{_WS}+|{_WS}+$"

# A CNPJ as written: 00.000.000/0000-00, not inside a longer run of digits.
CNPJ_PATTERN = r"(?<![0-9])[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}(?![0-9])"


def unicode_strip(c):
    return F.regexp_replace(c, _STRIP, "")


def typed_instruments(instruments: DataFrame) -> DataFrame:
    """Four real dates and quality flags per current instrument."""
    typed = instruments.select(*ARCHIVE_KEY, *[strict_date(src).alias(name) for name, src in DATE_FIELDS])
    bad = sum(F.col(name).isNull().cast("int") for name, _ in DATE_FIELDS)
    return typed.withColumns(
        {
            "bad_dates": bad.cast("int"),
            "inverted": F.col("valid_to") < F.col("valid_from"),
            "signed_after": F.col("sign_date") > F.col("reg_date"),
        }
    )


def registration_window(records: DataFrame, end: dt.date, start: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Records registered between ``start`` and ``end``, both inclusive."""
    reg = strict_date("data_registro")
    return (
        records.select("run_id", "uf", "tipo_codigo", "pagina", "row_idx", "id_mediador", reg.alias("reg_date"))
        .filter(F.col("reg_date").between(F.lit(start), F.lit(end)))
    )


def active_instruments_by_month(
    typed: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None
) -> DataFrame:
    """Instruments in force per calendar month, state and type.

    Each instrument adds +1 at the month its validity starts and -1 at the
    month after it ends. Summing these events per (uf, tipo, month) and
    running the sum over each group's distinct event months gives the count
    in force from one event month to the next; only those segments are
    expanded into months, so the work follows the size of the answer, not
    the length of any one validity.
    """
    ok = typed.filter(
        F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
    starts = ok.select("uf", "tipo", F.trunc("valid_from", "month").alias("m"), F.lit(1).alias("d"))
    ends = ok.select("uf", "tipo", F.add_months(F.trunc("valid_to", "month"), 1).alias("m"), F.lit(-1).alias("d"))
    events = starts.unionByName(ends).groupBy("uf", "tipo", "m").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("uf", "tipo").orderBy("m")
    segments = events.select(
        "uf",
        "tipo",
        "m",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n_active"),
        F.lead("m").over(w).alias("next_m"),
    ).filter((F.col("n_active") >= 1) & F.col("next_m").isNotNull())
    lo, hi = F.col("m"), F.add_months(F.col("next_m"), -1)
    if first_month is not None:
        lo = F.greatest(lo, F.trunc(F.lit(first_month), "month"))
    if last_month is not None:
        hi = F.least(hi, F.trunc(F.lit(last_month), "month"))
    clipped = segments.select("uf", "tipo", "n_active", lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    return clipped.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month"),
        "uf",
        "tipo",
        F.col("n_active").cast("bigint").alias("n_active"),
    )


def expiring_instruments(typed: DataFrame, instruments: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """Instruments whose validity ends within ``days`` of ``as_of``."""
    rows = typed.filter(F.col("valid_to").between(F.lit(as_of), F.date_add(F.lit(as_of), days)))
    ids = instruments.select(*ARCHIVE_KEY, "id_mediador")
    return rows.join(ids, ARCHIVE_KEY).select(
        *ARCHIVE_KEY,
        "id_mediador",
        "valid_to",
        F.datediff("valid_to", F.lit(as_of)).cast("int").alias("days_left"),
    )


def nearest_rank(hist: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles from a histogram (group, value, n).

    For each quantile q, the smallest value whose cumulative count reaches
    q x n. The window runs over distinct values of a group, not raw rows.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    cum = hist.withColumns({"_cum": F.sum("n").over(w), "_tot": F.sum("n").over(total)})
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col(value))).alias(name) for name, q in qs.items()]
    return cum.groupBy(*group).agg(*aggs)


def registration_lag_stats(typed: DataFrame) -> DataFrame:
    """Days from signature to registration per state and type: n, min, p50, p90, max."""
    lags = typed.filter(F.col("reg_date").isNotNull() & F.col("sign_date").isNotNull()).select(
        "uf", "tipo", F.datediff("reg_date", "sign_date").alias("lag")
    )
    hist = lags.groupBy("uf", "tipo", "lag").agg(F.count(F.lit(1)).alias("n"))
    pct = nearest_rank(hist, ["uf", "tipo"], "lag", {"p50": 0.5, "p90": 0.9})
    basic = hist.groupBy("uf", "tipo").agg(
        F.sum("n").cast("bigint").alias("n"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag")
    )
    return basic.join(pct, ["uf", "tipo"]).select(
        "uf",
        "tipo",
        "n",
        F.col("min_lag").cast("int").alias("min_lag"),
        F.col("p50").cast("int").alias("p50"),
        F.col("p90").cast("int").alias("p90"),
        F.col("max_lag").cast("int").alias("max_lag"),
    )


def coverage_rollup(instruments: DataFrame) -> DataFrame:
    """Instruments and document coverage by (uf, tipo, ano) with subtotals and a total."""
    rolled = instruments.rollup("uf", "tipo", "ano").agg(
        F.count(F.lit(1)).alias("n_instruments"),
        F.count("pdf_sha256").alias("n_with_document"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "uf_tipo_ano")
        .when(F.col("_gid") == 1, "uf_tipo")
        .when(F.col("_gid") == 3, "uf")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "uf",
        "tipo",
        "ano",
        "n_instruments",
        "n_with_document",
        (F.col("n_with_document") / F.col("n_instruments")).alias("coverage"),
    )


def party_names(text: str) -> Column:
    """The parties that a parties text names, in order: an array, null for a null text."""
    return F.filter(F.transform(F.split(F.col(text), "[&;]"), unicode_strip), lambda p: p != "")


def tax_ids(text: str) -> Column:
    """The digits of every company tax id (CNPJ) in a text, in order, repeats included."""
    found = F.regexp_extract_all(F.col(text), F.lit(CNPJ_PATTERN), 0)
    return F.transform(found, lambda cnpj: F.regexp_replace(cnpj, "[^0-9]", ""))


def party_split(instruments: DataFrame) -> DataFrame:
    """One row per party named in each instrument's parties text.

    The text is split at every ``&`` and ``;``; pieces are stripped and empty
    ones dropped. Parties separated only by line breaks on the page arrive
    joined and stay one piece.
    """
    return instruments.select(*ARCHIVE_KEY, F.posexplode(party_names("partes")).alias("party_idx", "party")).withColumn(
        "party_idx", F.col("party_idx").cast("int")
    )


def cnpj_index(instruments: DataFrame) -> DataFrame:
    """Company tax ids (CNPJ) mentioned in each instrument's parties."""
    found = instruments.select(*ARCHIVE_KEY, F.explode(tax_ids("partes")).alias("cnpj"))
    return found.groupBy("cnpj", *ARCHIVE_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_mentions"))


def normalize_cnpjs(cnpjs: list[str]) -> list[str]:
    """Digits of each given id; ids without exactly 14 digits are dropped."""
    digits = ["".join(ch for ch in c if ch.isdigit()) for c in cnpjs if c is not None]
    return sorted({d for d in digits if len(d) == 14})


def instruments_by_cnpj(index: DataFrame, instruments: DataFrame, cnpjs: list[str], uf: str | None = None) -> DataFrame:
    """Current instruments naming any of ``cnpjs``, optionally in one state."""
    wanted = normalize_cnpjs(cnpjs)
    hits = index.filter(F.col("cnpj").isin(wanted))
    if uf is not None:
        hits = hits.filter(F.col("uf") == uf.upper())
    fields = instruments.select(*ARCHIVE_KEY, "id_mediador", "vigencia_inicio", "vigencia_fim")
    return hits.join(fields, ARCHIVE_KEY).select("cnpj", *ARCHIVE_KEY, "id_mediador", "vigencia_inicio", "vigencia_fim")


def approx_distinct_instruments(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registry ids per state and type (HyperLogLog++)."""
    return records.groupBy("uf", "tipo").agg(F.approx_count_distinct("id_mediador", rsd).alias("n_ids"))


def document_size_quantiles(instruments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q50, q90 and q99 of stored document sizes per type."""
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        instruments.filter(F.col("n_bytes").isNotNull())
        .groupBy("tipo")
        .agg(q.alias("_q"))
        .select("tipo", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["q50", "q90", "q99"])])
    )

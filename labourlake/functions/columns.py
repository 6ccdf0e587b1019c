"""Reusable column expressions and a size-checked broadcast join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension-sized sides up to this many rows are broadcast; larger ones use
# the regular shuffle join that adaptive execution plans.
BROADCAST_ROW_LIMIT = 200_000

# A date exactly as dd/MM/yyyy with two-digit day and month.
STRICT_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def strict_date(text: Column | str) -> Column:
    """``dd/MM/yyyy`` text as a date, null unless it is exactly that shape
    and a real calendar day (``31/02/2020``, ``05/03/21`` and ``n/d`` are null)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds between two times without zone, whatever the session's time zone."""
    return (later - earlier).cast("interval second").cast("decimal(18,6)").cast("double")


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column (strings hashed as UTF-8)."""
    return F.sha2(c, 256)


def key_struct(*names: str) -> Column:
    return F.struct(*[F.col(n) for n in names])


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", row_bound: int | None = None) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting it only behind a size check.

    ``row_bound`` is a known upper bound on the rows of ``small`` (for a
    per-shard summary, the number of shards). When it is at most
    :data:`BROADCAST_ROW_LIMIT` the small side is broadcast, so the big side
    is not shuffled on a possibly skewed key; otherwise the regular join runs
    and adaptive execution handles skew.
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, how)


# A key referenced by at least this many big-side rows is joined by broadcast.
HOT_KEY_ROWS = 50_000
# At most this many hot keys, the hottest, are split off. Any other key then
# has fewer rows than a thousandth of the whole.
MAX_HOT_KEYS = 1_000


def join_hot_split(
    big: DataFrame,
    small: DataFrame,
    key: str,
    counts: DataFrame,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``small`` (a few rows per key) into ``big`` whose ``key`` may be hot.

    ``counts`` holds ``(key, n)``: an upper bound on big's rows per key,
    already known upstream (for documents, their references). Keys with
    ``n >= hot_rows`` are hot; there are at most ``sum(n) / hot_rows`` of
    them and the :data:`MAX_HOT_KEYS` hottest are taken. Big's rows of hot keys
    join a broadcast copy of small's rows for those keys, so no task receives
    a hot key's rows; the rest takes the regular shuffle join. Rows with a
    null key stay on the regular side (for an outer join they keep nulls).
    """
    found = counts.filter(F.col(key).isNotNull() & (F.col("n") >= hot_rows))
    hot = [r[0] for r in found.orderBy(F.desc("n"), key).limit(MAX_HOT_KEYS).select(key).collect()]
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    cold = big.filter(~is_hot).join(small.filter(~is_hot), key, how)
    warm = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    return cold.unionByName(warm)

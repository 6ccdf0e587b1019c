"""Repairs the order of roles in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns may be kept, given another role,
deleted or inserted. The cheapest repair is found by interval parsing: each
span of turns has a cell with the cheapest edits for every symbol of a grammar
in Chomsky normal form, and cells of neighbouring spans are combined, short
spans first. A symbol (p, q) stands for turns that lead from role p to role q,
and its rules are (p, q) -> (p, r) (r, q). As these hold for any split of a
span, one split per span finds the same cell as all of them, so long
conversations take time in proportion to their turns.

The texts never enter the parse: each turn is one character there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import Kept, stored

WHITE = " \t\n\x0b\x0c\r"

# What may follow each role, by initial. "" is the start of a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# Roles that a conversation may end with.
LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Turns whose codes are gathered in one string.
BLOCK = 4096

Cell = dict[tuple[str, str], tuple[int, str]]  # the cheapest edits for each symbol: their cost and initials


def cheapest(found: Iterator[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in found:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts.

    The lesser of two edits with equal cost stays the lesser whatever follows:
    neither can be the beginning of the other, as more insertions cost more.
    """
    return cheapest(
        ((p, q), (cost + more, edits + others))
        for (p, r), (cost, edits) in left.items()
        for (start, q), (more, others) in right.items()
        if start == r
    )


def closure() -> Cell:
    """The cell of no turn at all: what insertions alone can do."""
    cell: Cell = {(p, p): (0, "") for p in FOLLOWS}
    step = cell | {(p, q): (INSERT, "I") for p in FOLLOWS for q in FOLLOWS[p] if q in ROLES}
    while (wider := combined(cell, step)) != cell:
        cell = wider
    return cell


@Kept
def turn_cell(code: str) -> Cell:
    """The cell of one turn, with insertions on either side. For codes see :func:`turn_code`."""
    cell: Cell = {(p, p): (DELETE, "D") for p in FOLLOWS}
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        for p in FOLLOWS:
            for q in FOLLOWS[p]:
                if q == code.lower():
                    cell[p, q] = (extra, "K")
                elif q in ROLES:
                    cell[p, q] = (extra + REROLE, "R")
    return combined(combined(closure(), cell), closure())


def parse(codes: str) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits; of equally cheap ones, the first in order."""
    cells = [turn_cell(code) for code in codes] or [closure()]
    while len(cells) > 1:
        pairs = [combined(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return min(edits for (p, q), edits in cells[0].items() if p == "" and q in LAST)


def outcome(codes: str, edits: str) -> list[str]:
    """What becomes of each turn: a kept one gives ``k``, one with a new role that role's initial.

    Inserted turns are capitals before it, or after the last one. Deleted turns give nothing.
    """
    turns, now, waiting, last = iter(codes), "", "", ""
    found = []
    for edit in edits:
        code = next(turns).lower() if edit != "I" else ""
        if edit != "D":
            last = code if edit == "K" else "a" if last == "u" else "u"
        now = {"I": last.upper(), "K": "k", "R": last, "D": ""}[edit]
        if edit == "I":
            waiting += now
        else:
            found.append(waiting + now)
            waiting = ""
    found[-1] += waiting
    return found


def turn_code(fault: Column) -> Column:
    """A turn as one character.

    ``-`` if it must go, else its role's initial, ``s``, ``u``, ``a`` or ``x``
    for all others; a capital if its text is truncated.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)


def ordered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns with their ``place``, which grows by one from turn to turn within a task's part of a conversation."""
    text = {name: F.coalesce(F.col(column), F.lit(" ")).alias(name) for name, column in (("role", role_col), ("text", text_col))}
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), *text.values())
    # Ranges cut through long conversations, so that none has to fit into one task.
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
    ordered = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """Each turn's first ``fault`` and its code, without its text."""
    bare = F.rtrim("text", F.lit(WHITE))
    short = ordered.select(
        "conv_id",
        "turn",
        "place",
        "role",
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        F.sha2("text", 256).alias("digest"),
    )
    # Few turns say what an earlier one said; only those are joined.
    same = ["conv_id", "role", "digest"]
    said = short.filter("fault is null or fault <> 'blank'").groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeated = said.filter("n > 1").select(*[F.col(c).alias(f"_{c}") for c in same], "first")
    equal = short["conv_id"].eqNullSafe(F.col("_conv_id")) & (short["role"] == F.col("_role")) & (short["digest"] == F.col("_digest"))
    fault = F.when(F.col("place") > F.col("first"), "duplicate").otherwise(F.col("fault"))
    return short.join(repeated, equal, "left").select(
        "conv_id", "turn", "place", "role", fault.alias("fault"), turn_code(fault).alias("code")
    )


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation.

    Turns are taken in the order of ``turn``, nulls first, then of role and
    text. A null role or text counts as one space. A turn's first fault counts:
    ``blank`` (white space alone), ``duplicate`` (role and text as in an earlier
    turn) or ``truncated`` (no final full stop, exclamation or question mark).
    Blank and duplicate turns are deleted. Turns with a null conversation id are
    one conversation; other columns are ignored; an empty table gives no row.
    Texts may have any length, as they are only hashed and compared where they are read.

    Returns two tables. One row per conversation: ``conv_id, gaps`` (missing
    turn numbers between the smallest and largest), ``blank, duplicate,
    truncated, illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit`` (initials of keep, rerole, delete and insert, in
    order). One row per turn after the repair: ``conv_id, place, step, role,
    text``, ordered by ``place`` and ``step``.
    """
    ordered = ordered_turns(turns, conv_col, turn_col, role_col, text_col)
    coded = stored(with_faults(ordered), "turn_codes")

    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    blocks = coded.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "code", letter.alias("initial")))).alias("turns")
    )
    joined = [F.array_join(f"turns.{name}", "").alias(name) for name in ("code", "initial")]
    blocks = blocks.select("conv_id", F.struct(F.get("turns.place", F.lit(0)).alias("place"), *joined).alias("block"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))
    kind = whole.schema["conv_id"].dataType.simpleString()
    parsed = stored(
        whole.mapInArrow(
            repaired, f"conv_id {kind}, cost long, audit string, illegal long, blocks array<struct<place long, turns array<string>>>"
        ),
        "repairs",
    )

    def count(fault: str) -> Column:
        return F.count(F.when(F.col("fault") == fault, 1)).alias(fault)

    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = coded.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), *[count(fault) for fault in ("blank", "duplicate", "truncated")]
    )
    audits = faults.join(parsed.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    left = parsed.select("conv_id", F.explode("blocks").alias("block")).select(
        "conv_id", "block.place", F.posexplode("block.turns").alias("nth", "turns")
    )
    left = left.filter("turns <> ''").select(
        "conv_id", (F.col("place") + F.col("nth")).alias("place"), F.posexplode(F.split("turns", "")).alias("step", "edit")
    )
    inserted = F.lower("edit") != F.col("edit")
    new_role = F.create_map(*[F.lit(x) for role in ROLES.items() for x in role])[F.lower("edit")]
    added = left.filter(inserted).select("conv_id", "place", "step", new_role.alias("role"), F.lit("").alias("text"))
    given = left.filter(~inserted).select("place", "step", F.when(F.col("edit") != "k", new_role).alias("given"))
    kept = ordered.join(given, "place").select("conv_id", "place", "step", F.coalesce("given", "role").alias("role"), "text")
    return audits, kept.unionByName(added)


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repair of each conversation, from its turns' codes and initials in blocks."""
    legal = {p + q for p in FOLLOWS if p for q in FOLLOWS[p]}
    turns = pa.list_(pa.struct([("place", pa.int64()), ("turns", pa.list_(pa.string()))]))
    for batch in batches:
        rows = []
        for blocks in batch.column("blocks").to_pylist():
            codes, initials = ("".join(block[name] for block in blocks) for name in ("code", "initial"))
            cost, audit = parse(codes)
            left, start, parts = outcome(codes, audit), 0, []
            for block in blocks:
                end = start + len(block["code"])
                parts.append({"place": block["place"], "turns": left[start:end]})
                start = end
            rows.append((cost, audit, sum(a + b not in legal for a, b in zip(initials, initials[1:])), parts))
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.int64(), turns))]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "cost", "audit", "illegal", "blocks"])


def conversation_digests(repaired_turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's turns as lines ``role:text``, joined by line breaks.

    A conversation's texts pass through one task, as a digest needs, but one after the other.
    """
    kind = repaired_turns.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv_id], id_type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for found, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest and found == conv_id:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest:
                    yield row()
                conv_id, digest = found, hashlib.sha256(line.encode())
        if digest:
            yield row()

    lines = repaired_turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "line").mapInArrow(hashed, f"conv_id {kind}, sha256 string")

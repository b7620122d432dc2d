"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A good conversation is an optional system message and then pairs of a user's
and an assistant's message.  The cheapest edits that lead to one are found by weighted
interval parsing (CYK).  The repair grammar is in Chomsky normal form: a symbol
``pq`` stands for edits that lead from state ``p`` to state ``q``, where the state is the role written last.
It derives a single row with one edit, or two neighbouring spans as ``pr`` and
``rq``.  For each span, a cell holds the least (cost, edits) per symbol.
Insertions need no row, so their closure surrounds every row's own edit.

Cells are combined bottom-up by span length.  All ways to cut a span in two give
the same cell, as every derivation passes through some state at each cut, so one cut
per span is enough.  Equal costs mean that neither list of edits begins with the other, so
taking the least list in each cell also gives the least overall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidscope.operators.ordering import global_positions

Cell = dict[str, tuple[int, str]]

# States by the initial of the role written last; "-" is the empty conversation.
START, ENDS = "-", ("-", "a")
STEPS = ("-s", "-u", "su", "ua", "au")
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
SEGMENT = 4096
STAY: Cell = {s + s: (0, "") for s in "-sua"}
FAULTS = ("blank", "duplicate", "truncated")
LEGAL = ("su", "ua", "au")
COUNTS = [(name, pa.int64()) for name in (*FAULTS, "illegal")]
CELL = pa.list_(pa.struct([("symbol", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
SEGMENTS = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), *COUNTS, ("first", pa.string()), ("last", pa.string()), ("cell", CELL)])
REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), *COUNTS, ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def least(cells: Iterable[Cell]) -> Cell:
    """The least (cost, edits) of each symbol."""
    found: Cell = {}
    for cell in cells:
        for symbol, value in cell.items():
            if symbol not in found or value < found[symbol]:
                found[symbol] = value
    return found


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return least(
        {p + q: (cost + more, edits + after)}
        for (p, r), (cost, edits) in left.items() for (s, q), (more, after) in right.items() if r == s
    )


def _insertions() -> Cell:
    """The cheapest insertions between any two states, none at all included."""
    one = {step: (INSERT, "I") for step in STEPS if step[1] in ROLES}
    closure = STAY
    while (longer := least([closure, joined(closure, one)])) != closure:
        closure = longer
    return closure


@lru_cache(maxsize=1000)
def row_cell(initial: str, fault: str) -> Cell:
    """The cell of one row, by its role's initial and its fault (empty if none)."""
    edits = [{symbol: (DELETE, "D") for symbol in STAY}]
    if fault not in ("blank", "duplicate"):
        more = CUT_SHORT if fault == "truncated" else 0
        edits.append({step: (more, "K") for step in STEPS if step[1] == initial})
        edits.append({step: (REROLE + more, "R") for step in STEPS if step[1] in ROLES})
    around = _insertions()
    return joined(joined(around, least(edits)), around)


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of all rows, from spans of doubling length."""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else STAY


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the cheapest way to a good conversation, the first in order of characters if several."""
    return min(cell[START + end] for end in ENDS if START + end in cell)


def repaired(rows: Iterable[tuple[str | None, str | None]], edits: str) -> Iterator[tuple[str | None, str | None]]:
    """The ``(role, text)`` rows after the edits."""
    rows, left = iter(rows), len(edits) - edits.count("D")
    # Pairs fill the conversation from its end, so an odd number begins with the system message.
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit != "D":
            yield (role if edit == "K" else ROLES["ua"[left % 2]], text)
            left -= 1


# ---------------------------------------------------------------- on tables


def _digest() -> Column:
    """Digest of a row's role and text."""
    return F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def _facts(rows: DataFrame) -> DataFrame:
    """What the parsing needs to know of each row, without its text, numbered in order."""
    text = F.col("text")
    small = rows.select(
        "conv_id", "turn", _digest().alias("digest"), F.substring("role", 1, 1).alias("initial"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    placed = global_positions(small, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "digest")], "at")
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(False).alias("duplicate"))
    fault = F.when(F.col("blank"), "blank").when(F.col("duplicate").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return placed.join(firsts, "at", "left").select("conv_id", "at", "initial", F.coalesce(fault, F.lit("")).alias("fault"))


def _illegal(initials: Iterable[str]) -> int:
    return sum(a + b not in LEGAL for a, b in pairwise(initials))


def _parse_segment(table: pa.Table) -> pa.Table:
    """One row for each conversation, or part of one, among the rows of a segment."""
    found = []
    rows = table.sort_by("at").to_pylist()
    for conv_id, part in groupby(rows, itemgetter("conv_id")):
        part = list(part)
        initials, faults = [row["initial"] for row in part], [row["fault"] for row in part]
        cell = span_cell([row_cell(initial, fault) for initial, fault in zip(initials, faults, strict=True)])
        found.append({
            "conv_id": conv_id, "segment": rows[0]["segment"], **{fault: faults.count(fault) for fault in FAULTS},
            "illegal": _illegal(initials), "first": initials[0], "last": initials[-1],
            "cell": [{"symbol": symbol, "cost": cost, "edits": edits} for symbol, (cost, edits) in cell.items()]})
    return pa.Table.from_pylist(found, SEGMENTS)


def _finish(conv_id: int | None, rows: Iterator[dict]) -> dict:
    """Join the cells of a conversation's segments, then apply the cheapest edits to its texts as they pass."""
    kinds = groupby(rows, itemgetter("kind"))
    parts = list(next(kinds)[1])
    cost, audit = cheapest(span_cell([{c["symbol"]: (c["cost"], c["edits"]) for c in part["cell"]} for part in parts]))
    low = high = None
    distinct = 0

    def texts() -> Iterator[tuple[str | None, str | None]]:
        nonlocal low, high, distinct
        for row in next(kinds)[1]:
            turn = row["turn"]
            distinct += turn is not None and turn != high
            low, high = (turn if low is None else low), turn
            yield row["role"], row["text"]

    digest = hashlib.sha256()
    for at, (role, text) in enumerate(repaired(texts(), audit)):
        digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
    return {
        "conv_id": conv_id, "gaps": high - low + 1 - distinct if distinct else 0, **{fault: sum(part[fault] for part in parts) for fault in FAULTS},
        "illegal": sum(part["illegal"] for part in parts) + sum(a["last"] + b["first"] not in LEGAL for a, b in pairwise(parts)),
        "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def _finish_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[dict] = []
    rows = (row for batch in batches for at in range(0, len(batch), 500) for row in batch.slice(at, 500).to_pylist())
    for conv_id, own in groupby(rows, itemgetter("conv_id")):
        done.append(_finish(conv_id, own))
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, REPAIRED)
            done = []
    yield pa.RecordBatch.from_pylist(done, REPAIRED)


def repair(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``rows``; one row per ``conv_id`` of ``conversations``.

    Rows are taken by turn, null turns first, and equal turns in the order of a digest of role and text.  A row's first
    fault counts: ``blank`` (no word), ``duplicate`` (role and text stand earlier), ``truncated`` (no
    full stop, exclamation or question mark at the end).  ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles do not follow each other.  ``audit`` has the initial of each edit in order: keep, rerole,
    delete, insert.  ``repaired_sha256`` is the digest of the repaired rows as ``role:text`` lines.  A null
    role or text counts as an empty one.  Conversations without rows have zeros and the digest of an empty text.

    Parsing spreads a long conversation over many tasks.  Its texts then pass one task in order, since
    a digest is sequential, but are never held there.
    """
    texts = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    facts = _facts(texts).withColumn("segment", F.floor(F.col("at") / SEGMENT))
    cells = facts.groupBy("segment").applyInArrow(_parse_segment, from_arrow_schema(SEGMENTS))
    found = (
        cells.withColumn("kind", F.lit(0)).unionByName(texts.withColumn("kind", F.lit(1)), allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", "segment", "turn", _digest())
        .mapInArrow(_finish_all, from_arrow_schema(REPAIRED))
        .withColumnRenamed("conv_id", "_found")
    )
    known = conversations.select("conv_id").distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return known.join(found, known["conv_id"].eqNullSafe(found["_found"]), "left").select(
        "conv_id", *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in found.columns if c != "_found")
    )

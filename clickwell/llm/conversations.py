"""Repair the structure of conversations: turns that alternate between user and assistant.

A repaired conversation may start with a system turn; pairs of a user and an
assistant turn follow.  The cheapest edits that lead there come from a weighted
CYK parse.  The grammar is in Chomsky normal form: a symbol (p, r) derives the
turns that lead from role p to role r, through (p, r) -> (p, q) (q, r) or an
edit of one turn, before and after which turns may be inserted.  A cell keeps
the least cost of each symbol over a span of turns, and the edits that cost it.

As a symbol fixes the roles at both ends of its span, every split of a span
gives the same minimum, so one split is enough.  Spans are combined bottom-up
by length, which takes linear time, and a long conversation is parsed in
blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a cut-off turn that is not deleted costs CUT_OFF more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
SPACE = " \t\n\v\f\r"

#: Roles as initials; "" stands for the start of the conversation.
_START, _ENDS = "", ("", "a")
_FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_LEGAL = {"su", "ua", "au"}
#: Letters of turns for the parser: as they are, cut off, and to be deleted; "o" stands for all other roles.
_FINE, _CUT, _GONE = "suao", "SUAO", "1234"
#: Spans that one task combines for a block of a conversation, as a power of two.
_BLOCK_BITS = 6
#: Row numbers hold the partition above this bit.
_PART_BITS = 33

Cell = dict[tuple[str, str], tuple[int, str]]


def _least(found: list[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in found:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans; equal costs are settled by the edits in ASCII order."""
    return _least([((p, r), (a + b, x + y)) for (p, q), (a, x) in left.items() for (s, r), (b, y) in right.items() if q == s])


def _inserted() -> Cell:
    """Any number of inserted turns, none included."""
    closure = {(p, p): (0, "") for p in ("", "s", "u", "a")}
    one = closure | {(p, r): (INSERT, "I") for p, r in _FOLLOWS if r != "s"}
    while (longer := combine(closure, one)) != closure:
        closure = longer
    return closure


_INSERTED = _inserted()


@lru_cache(maxsize=1 << 14)
def _parse_short(letters: str) -> Cell:
    if len(letters) > 1:
        half = len(letters) // 2
        return combine(_parse_short(letters[:half]), _parse_short(letters[half:]))
    edits = [((p, p), (DELETE, "D")) for p in ("", "s", "u", "a")]
    if letters not in _GONE:
        extra = CUT_OFF if letters in _CUT else 0
        edits += [((p, r), (KEEP + extra, "K")) for p, r in _FOLLOWS if r == letters.lower()]
        edits += [((p, r), (REROLE + extra, "R")) for p, r in _FOLLOWS if r != "s"]
    return combine(combine(_INSERTED, _least(edits)), _INSERTED)


def merge(cells: list[Cell]) -> Cell:
    """Cell of consecutive spans, combined in pairs until one is left."""
    while len(cells) > 1:
        cells = [combine(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def parse(letters: str) -> Cell:
    """Cell of the turns that ``letters`` describes, at least one."""
    return merge([_parse_short(letters[i : i + 8]) for i in range(0, len(letters), 8)])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with ``at``, a number that grows along each conversation.

    Even equal rows can be dealt to different tasks, so no conversation, turn
    or group of copies has to fit one.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumns({"_head": F.substring("text", 1, 100), "_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "_head", "_hash", "_row"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")).checkpoint()


def _faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``at``, initial of the ``role`` and first ``fault`` of each turn."""
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("first_at")).select("first_at")
    said = F.rtrim("text", F.lit(SPACE))
    short = rows.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("role"), (said == "").alias("_blank"), F.substring(said, -1, 1).isin(".", "!", "?").alias("_ended"))
    fault = F.when(F.col("_blank"), "blank").when(F.col("first_at").isNull(), "duplicate").when(~F.col("_ended"), "truncated")
    return short.join(first, F.col("at") == F.col("first_at"), "left").select("conv_id", "turn", "at", "role", fault.alias("fault")).checkpoint()


def _letter() -> F.Column:
    """The letter of a turn for the parser."""
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, _FINE, _GONE)).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


_SPAN = "conv_id {id}, at long, first string, last string, illegal long, cell array<struct<left: string, right: string, cost: long, edits: string>>"


def _span_batch(ids: pa.Array, at: pa.Array, spans: list[tuple[str, str, int, Cell]]) -> pa.RecordBatch:
    cells = [[{"left": p, "right": r, "cost": cost, "edits": edits} for (p, r), (cost, edits) in cell.items()] for *_, cell in spans]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
    columns = [pa.array([s[i] for s in spans], t) for i, t in ((0, pa.string()), (1, pa.string()), (2, pa.int64()))]
    return pa.RecordBatch.from_arrays([ids, at, *columns, pa.array(cells, kind)], names=["conv_id", "at", "first", "last", "illegal", "cell"])


def _roles(letters: str) -> str:
    return letters.lower().translate(str.maketrans(_GONE, _FINE))


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for letters in batch.column("letters").to_pylist():
            roles = _roles(letters)
            illegal = sum(roles[i : i + 2] not in _LEGAL for i in range(len(roles) - 1))
            spans.append((roles[0], roles[-1], illegal, parse(letters)))
        yield _span_batch(batch.column("conv_id"), batch.column("at"), spans)


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for parts in batch.column("parts").to_pylist():
            cells = [{(c["left"], c["right"]): (c["cost"], c["edits"]) for c in part["cell"]} for part in parts]
            illegal = sum(part["illegal"] for part in parts) + sum(a["last"] + b["first"] not in _LEGAL for a, b in zip(parts, parts[1:], strict=False))
            spans.append((parts[0]["first"], parts[-1]["last"], illegal, merge(cells)))
        yield _span_batch(batch.column("conv_id"), batch.column("at"), spans)


def _parsed(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``illegal``, ``cost`` and ``audit`` of each conversation."""
    schema = _SPAN.format(id=rows.schema["conv_id"].dataType.simpleString())

    def in_turn(*values: str) -> F.Column:
        return F.array_sort(F.collect_list(F.struct("at", *values)))

    letters = rows.select("conv_id", "at", _letter().alias("letter")).groupBy("conv_id", F.shiftright("at", _BLOCK_BITS).alias("block")).agg(in_turn("letter").alias("turns"))
    spans = letters.select("conv_id", F.col("block").alias("at"), F.array_join("turns.letter", "").alias("letters")).mapInArrow(_parse_blocks, schema).checkpoint()
    while (most := spans.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0) > 1:
        block = F.lit(0) if most <= 1 << _BLOCK_BITS else F.shiftright("at", _BLOCK_BITS)
        parts = spans.groupBy("conv_id", block.cast("long").alias("block")).agg(in_turn("first", "last", "illegal", "cell").alias("parts"))
        spans = parts.select("conv_id", F.col("block").alias("at"), "parts").mapInArrow(_merge_blocks, schema).checkpoint()
    whole = F.filter("cell", lambda c: (c["left"] == _START) & c["right"].isin(*_ENDS))
    best = F.array_min(F.transform(whole, lambda c: F.struct(c["cost"].alias("cost"), c["edits"].alias("audit"))))
    return spans.select("conv_id", "illegal", best.alias("best")).select("conv_id", "illegal", "best.cost", "best.audit")


def _cut_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the edits of a conversation to the parts that hold its turns."""
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("row", "part", "edits", "position", "size")}
        for row, (audit, parts) in enumerate(zip(batch.column("audit").to_pylist(), batch.column("parts").to_pylist(), strict=True)):
            edits = np.frombuffer(audit.encode(), dtype=np.uint8)
            turns = np.flatnonzero(edits != ord("I"))  # edits that belong to a turn
            written = np.concatenate([[0], np.cumsum(edits != ord("D"))])
            begin, seen = 0, 0
            for part in parts:
                seen += part["turns"]
                end = int(turns[seen - 1]) + 1 if seen < len(turns) else len(edits)
                for name, value in (("row", row), ("part", part["part"]), ("edits", audit[begin:end]), ("position", int(written[begin])), ("size", int(written[-1]))):
                    out[name].append(value)
                begin = end
        names = ("part", "position", "size")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(out["row"], pa.int64())), pa.array(out["edits"], pa.string()), *[pa.array(out[n], pa.int64()) for n in names]],
            names=["conv_id", "edits", *names],
        )


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their edits.  Each part of a conversation starts with a row that holds its edits."""
    edits, at, position, size = "", 0, 0, 0

    def role() -> str:  # a repaired conversation ends with the assistant
        return "assistant" if (size - position) % 2 else "user"

    for batch in batches:
        rows, written = batch.to_pydict(), []
        for i, given in enumerate(rows["edits"]):
            if given is not None:
                edits, at, position, size = given, 0, rows["position"][i], rows["size"][i]
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    written.append((i, position, rows["role"][i] if edit == "K" else role(), rows["text"][i], edit))
                    position += 1
            while at < len(edits) and edits[at] == "I":
                written.append((i, position, role(), "", "I"))
                at, position = at + 1, position + 1
        index, *columns = zip(*written, strict=True) if written else ([], [], [], [], [])
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(index, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]], names=["conv_id", "position", "role", "text", "edit"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by ``turn`` (null first), equal ones by role and
    text.  Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own, and an empty table gives no rows.

    The report has ``conv_id``; ``gaps`` in the turn numbers; the turns that are
    ``blank``, ``duplicate`` (role and text were there before) or ``truncated``
    (without a final mark), each counted for its first fault; ``illegal``, the
    neighbours whose roles may not follow each other; ``cost`` of the cheapest
    edits; and ``audit``, their initials: Keep, Rerole, Delete and Insert.  Blank
    and duplicate turns are always deleted.

    The repaired turns have ``conv_id``, ``position`` from 0, ``role``, ``text``
    and ``edit``.  A conversation whose turns were all deleted has none.
    """
    rows = _in_order(turns)
    checked = _faults(rows)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = checked.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(numbers, F.lit(0)).alias("gaps"), *faults)
    parsed = _parsed(checked)
    report = counts.join(parsed, F.col("_id").eqNullSafe(F.col("conv_id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").checkpoint()

    kind = rows.schema["conv_id"].dataType.simpleString()
    part = F.shiftright("at", _PART_BITS).alias("part")
    parts = checked.groupBy(F.col("conv_id").alias("_id"), part).agg(F.count("*").alias("turns")).groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("part", "turns"))).alias("parts"))
    edits = report.join(parts, F.col("_id").eqNullSafe(F.col("conv_id"))).select("conv_id", "audit", "parts").mapInArrow(_cut_audits, f"conv_id {kind}, edits string, part long, position long, size long")
    texts = rows.select("conv_id", part, "at", "role", "text")
    both = edits.unionByName(texts, allowMissingColumns=True).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")
    return report, both.mapInArrow(_apply_edits, f"conv_id {kind}, position long, role string, text string, edit string")

"""Repair of conversations: finds faulty turns and the cheapest edits that mend them.

A repaired conversation may start with the system and then has a user's and an assistant's
turn again and again.  Its edits are Keep, Rerole, Delete and Insert.  A depth-first
branch-and-bound search finds the cheapest ones.  It never follows an edit whose cost so far
and a lower bound for the turns behind it reach the best repair known, nor one that comes to a
turn and role at no lower cost than another did.  The bounds come from one pass from the last
turn to the first.  They are exact, so the first repair found is already the best, and the
search only has to prove it.

A conversation goes to one task, unless it is very long.  Then it is ordered and cut into
parts by Spark, and one task only sees a letter for each turn to choose the edits, which other
tasks carry out part by part.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.operators.sales import bounded_broadcast
from orderlens.session import write_and_read_back

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A conversation of more turns or characters is repaired in parts of about ``PART_TURNS`` turns.
LONG_TURNS, LONG_CHARACTERS, PART_BITS = 10_000, 1 << 26, 10
#: Long conversations whose ids are sent to all tasks; more are joined.
SENT_IDS = 100_000

_SPACE = "\t\n\v\f\r "
#: The last role of a repaired conversation so far, and where the role that must follow leads.
_LAST = ("", "s", "u", "a")
_FOLLOWING = (2, 2, 3, 2)
_ROLES = ("", "system", "user", "assistant")
#: Insertions that complete a conversation after each last role.
_CLOSING = (0, 2, 1, 0)

_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Outline(NamedTuple):
    """What the search needs of some consecutive turns: one letter a turn for its role and its fault.

    ``first`` and ``last`` are the numbers of the first and last numbered turn, ``gaps`` the
    numbers missing between them.
    """

    first: int | None
    last: int | None
    gaps: int
    roles: str
    faults: str


def outline(turns: Iterable[dict]) -> Outline:
    """Describes turns in order: ``turn``, ``role``, ``text``, ``copies`` and whether one like it came ``before``.

    Faults are b(lank), d(uplicate), t(runcated) or none (.).
    """
    first = last = None
    gaps, roles, faults = 0, [], []
    for x in turns:
        if (number := x["turn"]) is not None:
            first = number if first is None else first
            gaps += max(0, number - last - 1) if last is not None else 0
            last = number
        text, role = (x["text"] or "").rstrip(_SPACE), (x["role"] or "")[:1]
        own = "b" if not text else "d" if x["before"] else "." if text[-1] in ".!?" else "t"
        faults.append(own + ("b" if own == "b" else "d") * (x["copies"] - 1))
        roles.append((role if role and role in "sua" else "-") * x["copies"])
    return Outline(first, last, gaps, "".join(roles), "".join(faults))


def _bounds(roles: str, faults: str) -> array:
    """The least cost from each turn on, after each last role: four numbers a turn, and four for the end."""
    after = [INSERT * n for n in _CLOSING]
    out = array("q", after[::-1])
    for role, fault in zip(reversed(roles), reversed(faults)):
        costs = [DELETE + x for x in after]
        if fault in ".t":
            extra = TRUNCATED * (fault == "t")
            for last in range(4):
                costs[last] = min(costs[last], REROLE + extra + after[_FOLLOWING[last]])
                if _may_follow(last, role):
                    costs[last] = min(costs[last], extra + after[_LAST.index(role)])
        for _ in range(2):
            costs = [min(own, INSERT + costs[_FOLLOWING[last]]) for last, own in enumerate(costs)]
        after = costs
        out.extend(after[::-1])
    out.reverse()
    return out


def _may_follow(last: int, role: str) -> bool:
    return role == _LAST[_FOLLOWING[last]] or role == "s" and not last


def cheapest_edits(roles: str, faults: str) -> str:
    """The initials of the cheapest edits in order; the least in ASCII order of several.

    Blank and duplicate turns are deleted at once: an insertion before them can as well follow.
    """
    bounds, size = _bounds(roles, faults), len(roles)
    best, found = None, None
    reached: dict[int, int] = {}
    stack = [(0, 0, 0, None)]
    while stack:
        cost, at, last, trail = stack.pop()
        node = 4 * at + last
        if best is not None and cost + bounds[node] >= best or reached.get(node, cost + 1) <= cost:
            continue
        reached[node] = cost
        if at == size and not _CLOSING[last]:
            best, found = cost, trail
            continue
        following = _FOLLOWING[last]
        edits = []
        if at < size:
            edits.append((cost + DELETE, at + 1, last, ("D", trail)))
        if at == size or faults[at] in ".t":
            edits.append((cost + INSERT, at, following, ("I", trail)))
        if at < size and faults[at] in ".t":
            extra = cost + TRUNCATED * (faults[at] == "t")
            if _may_follow(last, roles[at]):
                edits.append((extra, at + 1, _LAST.index(roles[at]), ("K", trail)))
            edits.append((extra + REROLE, at + 1, following, ("R", trail)))
        # The last one pushed is followed first: the lowest bound, then the earliest letter.
        edits.sort(key=lambda x: (x[0] + bounds[4 * x[1] + x[2]], x[3][0]), reverse=True)
        stack += edits
    letters = []
    while found:
        letters.append(found[0])
        found = found[1]
    return "".join(reversed(letters))


_known_edits = lru_cache(1 << 16)(cheapest_edits)


def plan_repair(parts: list[Outline]) -> Iterator[dict]:
    """For each part of one conversation, its counts, edits and the last role before it."""
    roles, faults = ("".join(x[k] for x in parts) for k in (3, 4))
    audit = (_known_edits if len(roles) <= 64 else cheapest_edits)(roles, faults)
    last = number = None
    at = start = role = 0
    for k, x in enumerate(parts, 1):
        begin, before, cost = at, role, 0
        row = 0
        while at < len(audit) and (row < len(x.roles) or k == len(parts)):
            edit = audit[at]
            at += 1
            if edit in "IR":
                role = _FOLLOWING[role]
            elif edit == "K":
                role = _LAST.index(x.roles[row])
            cost += {"I": INSERT, "D": DELETE, "R": REROLE, "K": 0}[edit]
            if edit != "I":
                cost += TRUNCATED * (edit != "D" and x.faults[row] == "t")
                row += 1
        between = (last or "") + x.roles
        gap = x.first - number - 1 if number is not None and x.first is not None else 0
        yield {"gaps": x.gaps + max(0, gap), "blank": x.faults.count("b"), "duplicate": x.faults.count("d"),
               "truncated": x.faults.count("t"), "cost": cost, "audit": audit[begin:at], "after": before,
               "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(between, between[1:]))}
        last = x.roles[-1:] or last
        number = number if x.last is None else x.last


def carry_out(turns: Iterable[dict], audit: str, last: int) -> Iterator[dict]:
    """The repaired turns (``role``, ``text``) that edits make of turns after a ``last`` role."""
    rows = (row for x in turns for row in repeat(x, x["copies"]))
    for edit in audit:
        row = next(rows) if edit != "I" else {"text": ""}
        if edit in "IR":
            last = _FOLLOWING[last]
            yield {"role": _ROLES[last], "text": row["text"]}
        elif edit == "K":
            last = _LAST.index(row["role"][0])
            yield {"role": row["role"], "text": row["text"]}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _in_batches(rows: Iterable[dict], schema: pa.Schema, most: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _with_schema(df: DataFrame, function, schema: str) -> DataFrame:
    """``df`` mapped by a function from rows to rows, as dictionaries."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _in_batches(function(_rows(batches)), arrow), schema)


def _repaired_type(turns: DataFrame) -> str:
    kind = turns.schema["conv_id"].dataType.simpleString()
    return f"conv_id {kind}, part long, {_COUNTS}, turns array<struct<role: string, text: string>>"


def repair_short(turns: DataFrame) -> DataFrame:
    """Repairs conversations that fit into a task, one after the other."""

    def repair(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            own, seen = list(own), set()
            for x in own:
                like = (x["role"], x["text"])
                x |= {"copies": 1, "before": like in seen}
                seen.add(like)
            plan = next(plan_repair([outline(own)]))
            yield plan | {"conv_id": conv_id, "part": 0, "turns": list(carry_out(own, plan["audit"], 0))}

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", *_order())
    return _with_schema(ordered, repair, _repaired_type(turns))


def _order() -> list:
    return [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]


def repair_long(turns: DataFrame, part_bits: int = PART_BITS) -> DataFrame:
    """Repairs conversations of any length in parts of at most 2 ** ``part_bits`` different turns."""
    rows = write_and_read_back(turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")), "long-turns")
    order = ["conv_id", *_order()]
    placed = write_and_read_back(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "placed-turns")
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    turn = F.struct("place", "turn", "role", "text", "copies", F.col("new").isNull().alias("before"))
    parts = write_and_read_back(
        placed.join(firsts.select("place", F.lit(True).alias("new")), "place", "left")
        .groupBy("conv_id", F.shiftright("place", part_bits).alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("own")),
        "conversation-parts")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def describe(rows: Iterator[dict]) -> Iterator[dict]:
        for x in rows:
            yield outline(x["own"])._asdict() | {"conv_id": x["conv_id"], "part": x["part"]}

    def plan(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            own = list(own)
            plans = plan_repair([Outline(*(x[c] for c in Outline._fields)) for x in own])
            for x, result in zip(own, plans):
                yield result | {"conv_id": conv_id, "part": x["part"]}

    def repair(rows: Iterator[dict]) -> Iterator[dict]:
        for x in rows:
            yield x | {"turns": list(carry_out(x["own"], x["audit"], x["after"]))}

    outlines = _with_schema(parts, describe, f"conv_id {kind}, part long, first long, last long, gaps long, roles string, faults string")
    plans = _with_schema(outlines.repartition("conv_id").sortWithinPartitions("conv_id", "part"), plan,
                         f"conv_id {kind}, part long, {_COUNTS}, after int")
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("number"))
    return _with_schema(parts.join(plans.withColumnsRenamed({"conv_id": "id", "part": "number"}), same).drop("id", "number"),
                        repair, _repaired_type(turns))


def by_length(turns: DataFrame, long_turns: int, long_characters: int) -> tuple[DataFrame, DataFrame | None]:
    """The turns of conversations that fit into a task, and those of longer ones, if there are any."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    long = write_and_read_back(
        turns.groupBy(F.col("conv_id").alias("id")).agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("size"))
        .where((F.col("n") > long_turns) | (F.col("size") > long_characters)).select("id"), "long-conversations")
    if long.isEmpty():
        return turns, None
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    ids = bounded_broadcast(long, SENT_IDS)
    return turns.join(ids, same, "left_anti"), turns.join(ids, same, "left_semi")


def repair_conversations(turns: DataFrame, long_turns: int = LONG_TURNS, long_characters: int = LONG_CHARACTERS) -> DataFrame:
    """Repairs conversations given as turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns conv_id, part (in order; one, unless the conversation is very long), gaps (missing
    turn numbers), the number of turns whose first fault is blank, duplicate or truncated,
    illegal (neighbouring roles that may not follow each other), cost and audit (initials of the
    edits in order) and the repaired ``turns``.  Turns go by number, then role and text, nulls
    first.  A null text is blank; a turn without a known role is reroled or deleted; a null
    conv_id is one conversation; other columns are left out.
    """
    short, long = by_length(turns, long_turns, long_characters)
    return repair_short(short) if long is None else repair_short(short).unionByName(repair_long(long))


def repair_report(turns: DataFrame, conversations: DataFrame, long_turns: int = LONG_TURNS,
                  long_characters: int = LONG_CHARACTERS) -> DataFrame:
    """A row for each ``conv_id`` of ``conversations``: its counts, edits and a digest of the repaired turns.

    The digest is the SHA-256 of lines ``role:text``.  A conversation without turns has zeros,
    no edits and the digest of no text.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), F.coalesce(x["text"], F.lit("")))), "\n")
    short, long = by_length(turns, long_turns, long_characters)
    found = repair_short(short).select("conv_id", *numbers, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    if long is not None:
        def join(rows: Iterator[dict]) -> Iterator[dict]:
            for conv_id, parts in groupby(rows, itemgetter("conv_id")):
                total, digest, audit, empty = dict.fromkeys(numbers, 0), hashlib.sha256(), [], True
                for x in parts:
                    total |= {c: total[c] + x[c] for c in numbers}
                    audit.append(x["audit"])
                    if x["any"]:
                        digest.update(("" if empty else "\n").encode() + x["lines"].encode("utf-8"))
                        empty = False
                yield total | {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        parts = repair_long(long).select("conv_id", "part", *numbers, "audit", lines.alias("lines"), (F.size("turns") > 0).alias("any"))
        found = found.unionByName(_with_schema(
            parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), join, found.schema.simpleString()[7:-1]))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = {**dict.fromkeys(numbers, F.lit(0)), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, value).alias(c) for c, value in nothing.items()])

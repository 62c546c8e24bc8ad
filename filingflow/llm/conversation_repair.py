"""Repairs the structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Blank and repeated turns have to go, turns that break off are better
deleted than kept, and the rest is kept, given another role, deleted or completed by an
empty turn, whatever costs least in total.

The search is a Viterbi pass with one survivor per state of that pattern.  Survivors are
leaves of a tree of back pointers with reference counts.  As soon as all of them share an
ancestor, the edits up to it are final and leave the tree, so a task holds only the turns
that are still undecided.  A conversation may be longer than one task can handle: turns are
sorted over the cluster, each part of a conversation is first summed up by its best costs
from every state to every state, and the parts are then repaired independently.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingflow.llm.tables import stored
from filingflow.session import ship_library

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# States by what came last; the initial of the role that each of them accepts next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# DETOUR[t][s]: what it costs at most to go on from state t with the plan of state s, by an
# inserted turn or by deleting a system turn that only a start can keep.
DETOUR = {
    START: {SYSTEM: 0, USER: COSTS[INSERT], ASSISTANT: 0},
    SYSTEM: {USER: COSTS[INSERT]},
    USER: {START: COSTS[INSERT] + COSTS[DELETE], SYSTEM: COSTS[INSERT], ASSISTANT: COSTS[INSERT]},
    ASSISTANT: {START: COSTS[DELETE], SYSTEM: 0, USER: COSTS[INSERT]},
}
# Empty turns that complete a conversation ending in a state.
COMPLETION = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\v\f\r"
PIECE = ["conv_id", "piece"]
ORDER = ["turn", "role", "digest"]


class Turn(NamedTuple):
    """``times`` equal turns that follow each other."""

    turn: int | None
    role: str
    digest: bytes | None
    fault: str | None
    times: int


class Survivor(NamedTuple):
    """The best way into a state; ``rank`` orders the survivors' edits alphabetically."""

    cost: int
    rank: int
    node: Node | None = None


class Node:
    """One turn's edits on a path; ``uses`` counts the survivors and later nodes that build on it."""

    __slots__ = ("parent", "edits", "state", "uses")

    def __init__(self, parent: Node | None, edits: str, state: int):
        self.parent, self.edits, self.state, self.uses = parent, edits, state, 1
        if parent:
            parent.uses += 1

    def release(self) -> None:
        node: Node | None = self
        while node:
            node.uses -= 1
            node = node.parent if not node.uses else None


def _after(state: int) -> int:
    """The state after the role that ``state`` expects."""
    return USER if NEXT[state] == "u" else ASSISTANT


@cache
def moves(state: int, initial: str, fault: str | None) -> list[tuple[int, str, int]]:
    """(next state, edits, cost) of everything that can happen to a turn.

    An empty turn is only inserted right before a turn that stays: before a deletion it
    would cost the same and come later in the alphabet.
    """
    found = [(state, DELETE, COSTS[DELETE])]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for edits, at in (("", state), (INSERT, _after(state))):
        cost = extra + COSTS[INSERT] * len(edits)
        if initial == NEXT[at]:
            found.append((_after(at), edits + KEEP, cost + COSTS[KEEP]))
        elif initial == "s" and at == START:
            found.append((SYSTEM, edits + KEEP, cost + COSTS[KEEP]))
        found.append((_after(at), edits + REROLE, cost + COSTS[REROLE]))
    return found


def advance(survivors: dict[int, Survivor], turn: Turn) -> dict[int, tuple[int, int, str, int]]:
    """Per state after ``turn``: (cost, rank of the path before, edits, state before) of the best way there.

    Of equally cheap ways the alphabetically first stays.  No survivor's edits begin
    another's, since each has one letter other than I per turn, so comparing ranks
    compares the whole undecided edits.  A state that costs more than a detour from another
    one can't be on the cheapest way and is left out.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for state, (cost, rank, _) in survivors.items():
        for after, edits, price in moves(state, turn.role[:1], turn.fault):
            way = (cost + price * turn.times, rank, edits, state)
            if after not in best or way < best[after]:
                best[after] = way
    return {s: way for s, way in best.items() if all(way[0] <= best[t][0] + DETOUR[t].get(s, way[0]) for t in best if t != s)}


def _ranks(best: dict[int, tuple[int, int, str, int]]) -> dict[int, int]:
    return {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}


def _items(turns: Iterable[Turn]) -> Iterator[Turn]:
    """Of equal turns only the first can stay; the others are duplicates."""
    for turn in turns:
        if turn.times > 1 and turn.fault not in (BLANK, DUPLICATE):
            yield turn._replace(times=1)
            yield turn._replace(fault=DUPLICATE, times=turn.times - 1)
        else:
            yield turn


def summary(turns: Iterable[Turn]) -> dict[int, dict[int, Survivor]]:
    """The survivors of a part of a conversation, for every state in which it may begin."""
    found = {entry: {entry: Survivor(0, 0)} for entry in NEXT}
    for turn in _items(turns):
        for entry, survivors in found.items():
            best = advance(survivors, turn)
            ranks = _ranks(best)
            found[entry] = {state: Survivor(best[state][0], ranks[state]) for state in best}
    return found


def _final(survivors: dict[int, Survivor]) -> int:
    """The state from which the conversation is completed at the lowest cost."""
    price = lambda s: survivors[s].cost + COSTS[INSERT] * len(COMPLETION[s])
    return min(survivors, key=lambda s: (price(s), survivors[s].rank))


def join_parts(parts: list[dict[int, dict[int, Survivor]]]) -> list[tuple[int, int]]:
    """(first state, last state) of each part on the cheapest way through all of them."""
    survivors = {START: Survivor(0, 0)}
    origins = []
    for part in parts:
        best: dict[int, tuple[int, int, int, int]] = {}
        for entry, before in survivors.items():
            for state, (cost, rank, _) in part[entry].items():
                way = (before.cost + cost, before.rank, rank, entry)
                if state not in best or way < best[state]:
                    best[state] = way
        ranks = {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        origins.append({state: way[3] for state, way in best.items()})
        survivors = {state: Survivor(best[state][0], ranks[state]) for state in best}
    states = [_final(survivors)]
    for origin in reversed(origins):
        states.append(origin[states[-1]])
    states.reverse()
    return list(zip(states[:-1], states[1:], strict=True))


def repair(turns: Iterable[Turn], first: int = START, last: int | None = None) -> Iterator[tuple[str, Turn | None, str | None]]:
    """(edit, turn, role) in order; an inserted turn has no source, a deleted one no role.

    ``first`` and ``last`` are the states at the ends of a part of a conversation.
    Without ``last``, the conversation ends here.
    """
    survivors = {first: Survivor(0, 0)}
    undecided: deque[tuple[Turn, list[Node]]] = deque()
    for turn in _items(turns):
        best = advance(survivors, turn)
        ranks = _ranks(best)
        grown = {
            state: Survivor(cost, ranks[state], Node(survivors[before].node, edits, state))
            for state, (cost, _, edits, before) in best.items()
        }
        for survivor in survivors.values():
            if survivor.node:
                survivor.node.release()
        survivors = grown
        undecided.append((turn, [s.node for s in grown.values()]))
        yield from _decided(undecided)
    end = _final(survivors) if last is None else last
    for state, survivor in survivors.items():
        if state != end and survivor.node:
            survivor.node.release()
    yield from _decided(undecided)
    if last is None:
        for _ in COMPLETION[end]:
            end = _after(end)
            yield INSERT, None, ROLES[end]


def _decided(undecided: deque[tuple[Turn, list[Node]]]) -> Iterator[tuple[str, Turn | None, str | None]]:
    """Take off the turns at which all survivors share a node."""
    while undecided:
        turn, nodes = undecided[0]
        alive = [node for node in nodes if node.uses]
        if len(alive) > 1:
            return
        undecided.popleft()
        node = alive[0]
        for edit in node.edits:
            if edit == INSERT:
                yield INSERT, None, ROLES[USER if node.state == ASSISTANT else ASSISTANT]
            else:
                yield edit, turn, {KEEP: turn.role, REROLE: ROLES.get(node.state), DELETE: None}[edit]
        node.parent = None


def _runs(batches: Iterable[pa.RecordBatch], *more: str) -> Iterator[tuple[tuple, Iterator[Turn]]]:
    """The turns of each part of a conversation; parts follow each other in sorted batches."""

    def rows() -> Iterator[tuple[tuple, Turn]]:
        for batch in batches:
            column = lambda name: batch.column(name).to_pylist()
            keys = zip(*map(column, [*PIECE, *more]), strict=True)
            yield from zip(keys, map(Turn, *map(column, Turn._fields)), strict=True)

    for key, run in groupby(rows(), key=lambda row: row[0]):
        yield key, (turn for _, turn in run)


def _table(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _sorted_turns(rows: DataFrame) -> DataFrame:
    """One row for all equal turns, with their first fault, sorted over the cluster and cut into pieces."""
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)
    turns = rows.withColumn("fault", fault).groupBy("conv_id", *ORDER).agg(
        F.first("fault").alias("fault"), F.count(F.lit(1)).alias("times")
    )
    turns = stored(turns, "turns")
    earliest = (
        turns.where("fault is null or fault <> 'blank'")
        .groupBy(F.col("conv_id").alias("conv"), F.col("role").alias("as_role"), F.col("digest").alias("same"))
        .agg(F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("unnumbered"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    earliest = stored(earliest, "repeated-turns")  # a plain join of two tables splits a turn that is repeated often
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("as_role")) & (F.col("digest") == F.col("same"))
    seen = F.when(F.col("unnumbered"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first"))
    marked = turns.join(earliest, same, "left").withColumn(
        "fault", F.when(F.col("fault") == BLANK, BLANK).when(seen, DUPLICATE).otherwise(F.col("fault"))
    )
    ranged = marked.select("conv_id", *ORDER, "fault", "times").repartitionByRange("conv_id", *ORDER)
    return stored(ranged.sortWithinPartitions("conv_id", *ORDER).withColumn("piece", F.spark_partition_id()), "turns")


def _borders(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, first, last) of the parts of conversations that reach over several pieces.

    A piece shares at most one conversation with the next, so the driver joins no more
    than two short summaries for each piece.
    """
    spans = turns.groupBy(F.col("conv_id").alias("conv")).agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b")
    long = turns.join(F.broadcast(spans), F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi")
    key = turns.select(*PIECE).schema
    summed = StructType([*key, *StructType.fromDDL("entry int, state int, cost long, rank int")])
    names = to_arrow_schema(summed)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for piece, run in _runs(batches):
                for entry, survivors in summary(run).items():
                    yield from ((*piece, entry, state, s.cost, s.rank) for state, s in survivors.items())

        yield from _table(rows(), names)

    parts: dict = {}
    for row in _by_piece(long).mapInArrow(sum_up, summed).collect():
        part = parts.setdefault(row["conv_id"], {}).setdefault(row["piece"], {})
        part.setdefault(row["entry"], {})[row["state"]] = Survivor(row["cost"], row["rank"])
    borders = []
    for conversation, pieces in parts.items():
        places = sorted(pieces)
        states = join_parts([pieces[p] for p in places])
        borders += [(conversation, p, a, b if p != places[-1] else None) for p, (a, b) in zip(places, states, strict=True)]
    return turns.sparkSession.createDataFrame(borders, StructType([*key, *StructType.fromDDL("first int, last int")]))


def _by_piece(turns: DataFrame) -> DataFrame:
    return turns.repartition(*PIECE).sortWithinPartitions(*PIECE, *ORDER)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order of (piece, number).

    ``conversations`` has conv_id, turn, role and text.  A row of the result is a turn with
    its ``fault`` (blank, duplicate, truncated or null), its ``edit`` (K keep, R give another
    role, D delete, I insert), the role it came with (``source_role``), and the role and text
    that it has in the repaired conversation, null for deleted turns.  ``times`` counts equal
    deleted turns that follow each other.

    Turns are taken by number, null first; turns of one number by role and then by a digest
    of their text.  A null role or text counts as a space, a null conv_id is a conversation
    of its own.  An empty table gives no rows; other columns are not looked at.
    """
    ship_library(conversations.sparkSession)
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    texts = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))
    turns = _sorted_turns(texts)
    borders = _borders(turns).select(F.col("conv_id").alias("conv"), F.col("piece").alias("part"), "first", "last")
    at_border = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("piece") == F.col("part"))
    bordered = _by_piece(turns.join(F.broadcast(borders), at_border, "left").drop("conv", "part"))

    columns = "number long, edit string, turn long, source_role string, digest binary, fault string, times long, role string"
    edited = StructType([*turns.select(*PIECE).schema, *StructType.fromDDL(columns)])
    names = to_arrow_schema(edited)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conversation, piece, first, last), run in _runs(batches, "first", "last"):
                for number, (edit, turn, role) in enumerate(repair(run, first or START, last)):
                    source = turn or Turn(None, None, None, None, 1)
                    yield conversation, piece, number, edit, *source[:4], source.times, role

        yield from _table(rows(), names)

    edits = bordered.mapInArrow(mend, edited)
    spelled = texts.dropDuplicates(["conv_id", *ORDER]).select(
        *(F.col(c).alias(f"_{c}") for c in ("conv_id", *ORDER)), F.col("text").alias("kept_text")
    )
    own = (
        F.col("role").isNotNull()
        & F.col("conv_id").eqNullSafe(F.col("_conv_id"))
        & F.col("turn").eqNullSafe(F.col("_turn"))
        & (F.col("source_role") == F.col("_role"))
        & (F.col("digest") == F.col("_digest"))
    )
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("kept_text"))
    return edits.join(spelled, own, "left").select(
        "conv_id", "piece", "number", "edit", "fault", "times", "turn", "source_role", "role", text.alias("text")
    )


def conversation_audit(edits: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that may not follow
    each other, both before the repair.  The digest is of all turns as ``role:text``, one a line.
    A conversation's edits pass through one task as a stream, of which only the letters are held.
    """
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = StructType([*edits.select("conv_id").schema, *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["edit", "fault", "times", "turn", "source_role", "role", "text"]
        rows = (r for b in batches for r in zip(b.column("conv_id").to_pylist(), *(b.column(n).to_pylist() for n in names), strict=True))

        def totals() -> Iterator[tuple]:
            for conversation, run in groupby(rows, key=lambda r: r[0]):
                faults = {None: 0, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
                cost = illegal = distinct = 0
                lowest = highest = before = None
                letters, digest, line = [], hashlib.sha256(), ""
                for _, edit, fault, times, turn, source, role, text in run:
                    letters.append(edit * times)
                    cost += COSTS[edit] * times + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                    if role is not None:
                        digest.update(f"{line}{role}:{text}".encode())
                        line = "\n"
                    if edit == INSERT:
                        continue
                    faults[fault] += times
                    initial = source[:1]
                    illegal += times - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
                    before = initial
                    if turn is not None and turn != highest:
                        lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
                gaps = highest - lowest + 1 - distinct if distinct else 0
                found = [faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)]
                yield conversation, gaps, *found, illegal, cost, "".join(letters), digest.hexdigest()

        yield from _table(totals(), arrow)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "number")
    return ordered.mapInArrow(audit, schema)

"""Repair conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept, given another role or deleted, and empty turns
may be inserted.  What remains to be paid from a place on depends on four states alone:
nothing said yet, or a system, user or assistant turn said last.

The least costs are found from the end of a conversation backwards, and its edits by
walking forwards along them.  Only at checkpoints are the costs stored: their distance is
the square root of the longest conversation's length, and the costs in between are found
anew on the walk.  So no task ever holds more than such a block of turns, nor more than
one row for each block, however long a conversation is:

1. each block tells what it costs to get from any state before it to any state behind it;
2. per conversation, these give the costs at the checkpoints, from the last to the first;
3. each block is walked from all four states, which tells the state each one ends in;
4. per conversation, these give the state in which each block really begins.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.tasks import sorted_groups
from tickertone.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # what each edit, and an unfinished turn left in, costs

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# The state after a turn of each role that may follow.
FOLLOWS = {START: {SYSTEM, USER}, SYSTEM: {USER}, USER: {ASSISTANT}, ASSISTANT: {USER}}
# The one role that an inserted or changed turn can have, and what it costs to end here.
FREE = (USER, USER, ASSISTANT, USER)
ENDING = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 20  # more than any difference between states

# A turn is coded by its role's state (START for any other role) and its fault.
FAULTS = (None, "truncated", "duplicate", "blank")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
BLOCK_TURNS = 64  # least distance of checkpoints

Costs = tuple[int, ...]


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn in ASCII order, each with its cost and the state after it."""
    fault, role = FAULTS[code // 4], code % 4
    moves = [("D", DELETE, state)]
    if fault in (None, "truncated"):
        left_in = TRUNCATED if fault else 0
        moves += [("K", left_in, role)] if role in FOLLOWS[state] else []
        moves.append(("R", REROLE + left_in, FREE[state]))
    return moves


@lru_cache(maxsize=None)
def _before(code: int, after: Costs) -> Costs:
    """Least costs by state before a turn, with inserts before it, from those after it."""
    costs = [min(cost + after[new] for _, cost, new in _moves(code, state)) for state in range(4)]
    for _ in range(2):  # never more than two inserts in a row
        costs = [min(costs[state], INSERT + costs[FREE[state]]) for state in range(4)]
    return tuple(min(cost, FAR) for cost in costs)


@lru_cache(maxsize=None)
def _level(costs: Costs) -> tuple[Costs, int]:
    """Costs less the least of them, of which there are few, and that least one."""
    least = min(costs)
    return tuple(cost - least if cost < FAR else FAR for cost in costs), least


@lru_cache(maxsize=None)
def _choose(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The edits before and at a turn, least in ASCII order among the cheapest, and the state after."""
    before, edits = _before(code, after), ""
    while True:
        tight = [(edit, new) for edit, cost, new in _moves(code, state) if cost + after[new] == before[state]]
        if tight and tight[0][0] == "D" or INSERT + before[FREE[state]] != before[state]:
            return edits + tight[0][0], tight[0][1]
        edits, state = edits + "I", FREE[state]


def _crossing(codes: str) -> list[int]:
    """For each state behind a block, the costs of getting there from each state before it."""
    out = []
    for goal in range(4):
        costs, total = tuple(0 if state == goal else FAR for state in range(4)), 0
        for code in reversed(codes):
            costs, least = _level(_before(ord(code) - 65, costs))
            total += least
        out += [cost + total if cost < FAR else -1 for cost in costs]
    return out


def _walk(codes: str, end: Costs, state: int) -> tuple[list[str], int]:
    """Each turn's edits from the given state on, found between two checkpoints."""
    costs = [tuple(end)]
    for code in reversed(codes):
        costs.append(_level(_before(ord(code) - 65, costs[-1]))[0])
    edits = []
    for place, code in enumerate(codes):
        edit, state = _choose(ord(code) - 65, costs[len(codes) - 1 - place], state)
        edits.append(edit)
    return edits, state


def _crossings(codes: pa.Array) -> pa.Array:
    return pa.array([_crossing(block) for block in codes.to_pylist()], pa.list_(pa.int64()))


def _checkpoints(blocks: pa.Array) -> pa.Array:
    """The costs behind each block of a conversation, from the last one to the first."""
    out = []
    for crossings in blocks.to_pylist():
        ends = [ENDING]
        for crossing in reversed(crossings[1:]):
            ends.append(_level(tuple(
                min((crossing[4 * goal + state] + ends[-1][goal] for goal in range(4) if crossing[4 * goal + state] >= 0), default=FAR)
                for state in range(4)))[0])
        out.append(ends[::-1])
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


def _exits(codes: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array([[_walk(block, end, state)[1] for state in range(4)]
                     for block, end in zip(codes.to_pylist(), ends.to_pylist())], pa.list_(pa.int32()))


def _entries(blocks: pa.Array) -> pa.Array:
    """The state in which each block of a conversation begins."""
    out = []
    for exits in blocks.to_pylist():
        states = [START]
        for block in exits[:-1]:
            states.append(block[states[-1]])
        out.append(states)
    return pa.array(out, pa.list_(pa.int32()))


EDITED = "array<struct<edits: string, turns: array<struct<role: string, own: boolean>>>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("own", pa.bool_())]))


def _edits(codes: pa.Array, ends: pa.Array, entries: pa.Array, last: pa.Array) -> pa.Array:
    """Each turn's edits with the turns they leave; ``role`` is null where it stays."""
    out = []
    for block, end, state, closes in zip(*(column.to_pylist() for column in (codes, ends, entries, last))):
        edited, _ = _walk(block, end, state)
        turns = []
        for place, (code, edits) in enumerate(zip(block, edited)):
            kept = []
            for edit in edits:
                if edit != "D":
                    state = (ord(code) - 65) % 4 if edit == "K" else FREE[state]
                    kept.append({"role": None if edit == "K" else ROLES[state], "own": edit != "I"})
            while closes and place == len(block) - 1 and ENDING[state]:
                state, edits = FREE[state], edits + "I"
                kept.append({"role": ROLES[state], "own": False})
            turns.append({"edits": edits, "turns": kept})
        out.append(turns)
    return pa.array(out, pa.list_(pa.struct([("edits", pa.string()), ("turns", _TURNS)])))


def _per_conversation(blocks: DataFrame, value: str, found: str, compute, kind: str) -> DataFrame:
    """``compute`` over a conversation's blocks in order, back as one row (``block``, ``found``) for each."""
    listed = F.array_sort(F.collect_list(F.struct("block", value)))
    return (blocks.groupBy("conv").agg(listed.alias("held"))
            .select("held.block", F.arrow_udf(compute, f"array<{kind}>")(F.col(f"held.{value}")).alias(found))
            .select(F.explode(F.arrays_zip("block", found)).alias("x")).select("x.*"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns numbered by ``place``: ascending and gapless within a conversation and partition.

    Sorted ranges of all turns are dealt out, so a long conversation covers many tasks.
    """
    # Beginnings are enough of a text to sort by: Spark samples these keys to find the ranges.
    order = ["conv", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), F.xxhash64("text"), "row"]
    return (turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
            .sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id()))


def _fault_code(fault: Column) -> Column:
    return F.coalesce(*[F.when(fault == name, number) for number, name in enumerate(FAULTS) if name], F.lit(0))


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Every turn with its fault, its edits and the turns that they leave.

    Turns follow each other by ``turn_col``, nulls first; those that share a number come by
    role and text, equal ones side by side.  A null role or text counts as one space.  Columns of
    the result: ``conv``, ``turn``, ``role``, ``text``; ``place``, which orders turns;
    ``block``, shared by neighbouring turns of a conversation;

    * ``fault``: ``blank`` without anything but white space; else ``duplicate`` if role and
      text came earlier in the conversation; else ``truncated`` if no sentence ends it;
    * ``edits``: one letter each: D deletes the turn, K keeps it, R gives it another role, I
      inserts an empty turn before or after it.  Blank turns and duplicates always go.  Of
      the cheapest edits, a conversation has those least in ASCII order;
    * ``repaired``: the (role, text) of what stands there afterwards.

    Other columns are ignored.  Turns without a conversation id form one conversation.
    """
    given = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    ordered = cut_lineage(_in_order(given))
    longest = ordered.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    apart = max(BLOCK_TURNS, math.isqrt(longest) + 1)

    said = F.rtrim("text", F.lit(SPACES))
    slim = ordered.select("conv", "place", "role", F.sha2("text", 256).alias("digest"), (said == "").alias("blank"),
                          (~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"))
    firsts = slim.groupBy("conv", "role", "digest").agg(F.min("place").alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated"))
    role = F.coalesce(*[F.when(F.left("role", F.lit(1)) == initial, state) for initial, state in INITIALS.items()], F.lit(START))
    coded = (slim.join(firsts.select("first"), F.col("place") == F.col("first"), "left")
             .select("conv", "place", F.char(65 + 4 * _fault_code(fault) + role).alias("code")))
    in_block = F.array_sort(F.collect_list(F.struct("place", "code")))
    blocks = (coded.groupBy("conv", F.floor(F.col("place") / apart)).agg(F.min("place").alias("block"), in_block.alias("held"))
              .select("conv", "block", F.array_join("held.code", "").alias("codes")))
    blocks = cut_lineage(blocks)

    crossed = blocks.select("conv", "block", F.arrow_udf(_crossings, "array<long>")("codes").alias("crossing"))
    ends = _per_conversation(crossed, "crossing", "end", _checkpoints, "array<long>")
    ended = cut_lineage(blocks.join(ends, "block"))
    exits = ended.select("conv", "block", F.arrow_udf(_exits, "array<int>")("codes", "end").alias("exit"))
    entries = _per_conversation(exits, "exit", "entry", _entries, "int")
    last = blocks.groupBy("conv").agg(F.max("block").alias("block")).select("block", F.lit(True).alias("last"))
    edited = (ended.join(entries, "block").join(last, "block", "left")
              .select("block", "codes", F.posexplode(F.arrow_udf(_edits, EDITED)("codes", "end", "entry", F.coalesce("last", F.lit(False))))
                      .alias("at", "found"))
              .select((F.col("block") + F.col("at")).alias("place"), "block", "found.*",
                      F.floor((F.ascii(F.substring("codes", F.col("at") + 1, F.lit(1))) - 65) / 4).alias("fault")))
    names = F.array(*map(F.lit, FAULTS))
    return ordered.join(edited, "place").select(
        "conv", "turn", "role", "text", "place", "block", F.get(names, F.col("fault").cast("int")).alias("fault"), "edits",
        F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.col("role")).alias("role"),
                                                F.when(t["own"], F.col("text")).otherwise("").alias("text"))).alias("repaired"))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The conversations after ``repair``, one row a turn: ``conv``, ``place``, ``at``, ``role``, ``text``.

    Turns follow each other by ``place``, then ``at``.
    """
    return repaired.select("conv", "place", F.posexplode("repaired").alias("at", "kept")).select("conv", "place", "at", "kept.*")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each conversation's blocks in order; texts pass by without being kept."""
    def row():
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([illegal]), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
            ["first", "illegal", "audit", "repaired_sha256"])

    number = None
    for block in sorted_groups(batches, ["first", "block"]):
        first, _, initials, edits, lines = (column[0].as_py() for column in block.columns)
        if first != number:
            if number is not None:
                yield row()
            number, illegal, audit, digest, before, begun = first, 0, [], hashlib.sha256(), [], False
        pairs = [*before, *initials]
        illegal += sum(a + b not in LEGAL_PAIRS for a, b in zip(pairs, pairs[1:]))
        before = pairs[-1:]
        audit.append(edits)
        if lines is not None:
            digest.update(("\n" if begun else "").encode() + lines.encode())
            begun = True
    if number is not None:
        yield row()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` was given.

    ``gaps``: turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate``, ``truncated``: turns by fault; ``illegal``: neighbours that can't follow
    each other, before the repair; ``cost`` and ``audit``: all edits; ``repaired_sha256``:
    digest of the repaired ``role:text`` lines.
    """
    count = lambda letter: F.length("edits") - F.length(F.replace("edits", F.lit(letter), F.lit("")))
    unfinished = F.when((F.col("fault") == "truncated") & ~F.contains("edits", F.lit("D")), TRUNCATED).otherwise(0)
    cost = DELETE * count("D") + INSERT * count("I") + REROLE * count("R") + unfinished
    numbers = repaired.groupBy("conv", "turn").agg(
        F.min("place").alias("first"), F.sum(cost).alias("cost"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS if name])
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = numbers.groupBy("conv").agg(
        F.min("first").alias("first"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "cost")])
    line = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    in_block = F.array_sort(F.collect_list(F.struct("place", F.left("role", F.lit(1)).alias("initial"), "edits", line.alias("lines"))))
    lines = F.flatten("held.lines")
    blocks = (repaired.groupBy("conv", "block").agg(in_block.alias("held"))
              .join(counts.select(F.col("conv").alias("of"), "first"), F.col("conv").eqNullSafe(F.col("of")))
              .select("first", "block", "held.initial", F.array_join("held.edits", "").alias("edits"),
                      F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("lines")))
    described = (blocks.repartition("first").sortWithinPartitions("first", "block")
                 .mapInArrow(_describe, "first long, illegal long, audit string, repaired_sha256 string"))
    return counts.join(described, "first").select(
        "conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

"""Repairing the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty or an optional system message followed by pairs of user
and assistant messages.  Each message is kept, given another role or deleted, and empty
messages may be inserted; every edit has a cost.

All of it is one shortest path over whole numbers.  The high digits of a weight are the
cost.  The low digits spell the edits: every message owns ``SLOT`` octal digits, filled
from the left with the letters of the edits up to its own and padded with zeros.  Letters
are numbered in alphabetical order, so the smallest number is the cheapest repair and,
among equals, the first one in alphabetical order.  Weights only ever add up, so a long
conversation is weighed in blocks by many tasks, and only the numbers are put together.

Messages are ordered by turn (nulls first), then role, then a digest of role and text.
Null roles and texts count as one space.  Rows without a conversation id form one
conversation.  Roles other than system, user and assistant, also empty ones, have to be
replaced or deleted.  Repeated rows are duplicates of the first.  An empty table gives
empty results, and columns other than the four named ones are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.storage import stored

SPACE = " \t\n\v\f\r"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# Octal digits of the edits in alphabetical order; 0 pads.
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
# Up to two inserted messages and the edit of the message itself.
SLOT = 3
# Messages of one conversation that one task weighs at once.
BLOCK_BITS = 10

# What a conversation ends with so far: nothing, the system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_WANTED = {NOTHING: "u", SYSTEM: "u", ASSISTANT: "u", USER: "a"}
_ROLES = {"u": "user", "a": "assistant"}

_RUN = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("n", pa.int64()), ("weights", pa.list_(pa.binary())),
                  ("initials", pa.string()), ("illegal", pa.int64())])
RUN = "conv_id long, first long, n long, weights array<binary>, initials string, illegal long"
_EDIT = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("row", pa.int64()), ("new_role", pa.string()),
                   ("cost", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string())])
EDIT = "conv_id long, at long, row long, new_role string, cost long, illegal long, audit string"
_DIGEST = pa.schema([("conv_id", pa.int64()), ("digest", pa.string())])


@dataclass(frozen=True)
class Repair:
    """``report``: one row per conversation.  ``messages``: ``conv_id``, ``at`` (place from
    0), ``role`` and ``text`` of the repaired conversations."""

    report: DataFrame
    messages: DataFrame


def _code(letters: str, width: int) -> int:
    return int("".join(str(LETTERS[c]) for c in letters).ljust(width, "0"), 8)


@lru_cache(maxsize=None)
def _edges(initial: str, fault: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """``(from, to, cost, letters)`` of the best way over one message between two states."""
    best = {}
    for start in range(4):
        state, spent, letters = start, 0, ""
        for _ in range(SLOT):
            ways = [(state, DELETE_COST, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault == "truncated" else 0
                if (state, initial) in _NEXT:
                    ways.append((_NEXT[state, initial], extra, "K"))
                ways.append((_NEXT[state, _WANTED[state]], RENAME_COST + extra, "R"))
            for end, cost, letter in ways:
                way = (spent + cost, _code(letters + letter, SLOT))
                best[start, end] = min(best.get((start, end), way), way)
            state, spent, letters = _NEXT[state, _WANTED[state]], spent + INSERT_COST, letters + "I"
    return tuple((*key, *way) for key, way in best.items())


# Cost and letters of ending the conversation in each state.
_ENDS = ((0, ""), (2 * INSERT_COST, "II"), (INSERT_COST, "I"), (0, ""))


def _weigh_run(rows: list[tuple[str, str | None]], starts: range) -> list[int | None]:
    """The smallest weight from each of ``starts`` to each state over these messages."""
    bits = 3 * SLOT * len(rows)
    found = []
    for start in starts:
        best = [None] * 4
        best[start] = 0
        for i, row in enumerate(rows, 1):
            place, after = bits - 3 * SLOT * i, [None] * 4
            for a, b, cost, letters in _edges(*row):
                if best[a] is not None:
                    way = best[a] + (cost << bits) + (letters << place)
                    if after[b] is None or way < after[b]:
                        after[b] = way
            best = after
        found += best
    return found


def _bytes(weight: int | None) -> bytes | None:
    return None if weight is None else weight.to_bytes(weight.bit_length() // 8 + 1, "big")


def _breaks(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighs the messages of each conversation in each block; rows come in order."""
    def weighed(at, first, rows, opens):
        # Only a run at the start of a block can continue an earlier one.
        weights = _weigh_run(rows, range(4) if opens else range(1))
        initials = "".join(i or "?" for i, _ in rows)
        return {"conv_id": at[1], "first": first, "n": len(rows), "weights": [_bytes(w) for w in weights],
                "initials": initials[0] + initials[-1], "illegal": _breaks(initials)}

    at, first, rows, opens = None, None, [], True
    for batch in batches:
        done = []
        for block, conv_id, row, initial, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if (block, conv_id) != at:
                if at:
                    done.append(weighed(at, first, rows, opens))
                opens = at is None or at[0] != block
                at, first, rows = (block, conv_id), row, []
            rows.append((initial, fault))
        yield pa.RecordBatch.from_pylist(done, _RUN)
    if at:
        yield pa.RecordBatch.from_pylist([weighed(at, first, rows, opens)], _RUN)


def _extend(best: list[int | None], bits: int, weights: list[bytes | None], more: int) -> list[int | None]:
    """Adds a run of ``more`` low bits to the smallest weights, which have ``bits``."""
    after, mask = [None] * 4, (1 << more) - 1
    for i, w in enumerate(weights):
        if w is not None and best[i // 4] is not None:
            step = int.from_bytes(w, "big")
            way = (best[i // 4] << more) + (step >> more << bits + more) + (step & mask)
            if after[i % 4] is None or way < after[i % 4]:
                after[i % 4] = way
    return after


def _edits(conv_id, runs: list[tuple[int, int]], best: list[int | None], illegal: int) -> Iterator[dict]:
    """The report of a conversation (``at`` is null), then its messages after the repair."""
    ends, width = [], SLOT * sum(n for _, n in runs)
    for weight, (cost, letters) in zip(best, _ENDS):
        if weight is not None:
            ends.append((weight << 6) + (cost << 3 * width + 6) + _code(letters, 2))
    digits = f"{min(ends) & (1 << 3 * width + 6) - 1:0{width + 2}o}"
    audit = digits.translate({ord("0"): None, **{ord(str(d)): c for c, d in LETTERS.items()}})
    yield {"conv_id": conv_id, "cost": min(ends) >> 3 * width + 6, "illegal": illegal, "audit": audit}
    rows = (first + i for first, n in runs for i in range(n))
    opening = (len(audit) - audit.count("D")) % 2  # an odd number of messages starts with the system's
    at = 0
    for letter in audit:
        row = None if letter == "I" else next(rows)
        if letter != "D":
            role = "assistant" if (at - opening) % 2 else "user"
            yield {"conv_id": conv_id, "at": at, "row": row, "new_role": None if letter == "K" else role}
            at += 1


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the weighed runs of each conversation together; they come in order."""
    def chosen():
        runs = (run for batch in batches for run in batch.to_pylist())
        for conv_id, group in groupby(runs, lambda r: r["conv_id"]):
            best, bits, illegal, last, spans = [0, None, None, None], 0, 0, "", []
            for r in group:
                more = 3 * SLOT * r["n"]
                best = _extend(best, bits, r["weights"], more)
                illegal += r["illegal"] + _breaks(last + r["initials"][0])
                bits, last = bits + more, r["initials"][1]
                spans.append((r["first"], r["n"]))
            yield from _edits(conv_id, spans, best, illegal)

    return _in_batches(chosen(), _EDIT)


def _content() -> Column:
    """Tells messages of a conversation apart by role and text."""
    name = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"),
                    F.length("role").cast("string"), F.lit(":"), "role")
    return F.unhex(F.sha2(F.concat(name.cast("binary"), F.col("text").cast("binary")), 256))


def _judged(messages: DataFrame) -> DataFrame:
    """The messages in order, each with its first fault, without their texts."""
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    keys = ["conv_id", "turn", "role", "content"]
    narrow = messages.select(
        "conv_id", "turn", "role", _content().alias("content"),
        F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").alias("fault"),
        F.monotonically_increasing_id().alias("copy"))  # deals repeated rows to several tasks
    placed = stored(narrow.repartitionByRange(*keys, "copy").sortWithinPartitions(*keys, "copy")
                    .withColumn("row", F.monotonically_increasing_id()).drop("copy"))
    repeated = (placed.where("fault is null or fault != 'blank'").groupBy("content")
                .agg(F.min("row").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = F.col("row") > F.col("original")
    return stored(placed.join(repeated, "content", "left").select(
        "conv_id", "turn", "row", "content", F.substring("role", 1, 1).alias("initial"),
        F.when((F.col("fault") == "blank").eqNullSafe(F.lit(True)), "blank").when(later, "duplicate")
        .otherwise(F.col("fault")).alias("fault")))


def repair(conversations: DataFrame) -> Repair:
    """Finds the faults of all conversations and their cheapest repair.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A message is
    ``blank`` without visible characters, ``duplicate`` if role and text came before, and
    ``truncated`` if it ends without a full stop, exclamation or question mark; the first
    of these counts.  Blank and duplicate messages have to go.

    The report has ``conv_id``, ``gaps`` (missing turns), the number of messages with each
    fault, ``illegal`` (neighbours whose roles cannot follow each other), ``cost`` and
    ``audit``: K for keep, R for another role, D for delete and I for insert.
    """
    space = F.lit(" ")
    messages = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    judged = _judged(messages)
    runs = (judged.select(F.shiftright("row", BLOCK_BITS).alias("block"), "conv_id", "row", "initial", "fault")
            .repartition("block").sortWithinPartitions("row").mapInArrow(_weigh, RUN))
    edits = stored(runs.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(_choose, EDIT))

    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    chosen = edits.where("at is null").select(F.col("conv_id").alias("id"), "illegal", "cost", "audit")
    report = faults.join(chosen, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    kept = edits.where("row is not null").join(judged.select("row", "content"), "row").select(
        "conv_id", "at", "new_role", "content")
    texts = messages.select(_content().alias("content"), "role", "text").dropDuplicates(["content"])
    repaired = texts.join(kept, "content").select("conv_id", "at", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.where("at is not null and row is null").select(
        "conv_id", "at", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(report, repaired.unionByName(inserted))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashed():
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for conv_id, group in groupby(rows, lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, line) in enumerate(group):
                digest.update(b"\n" * (i > 0) + line.as_py())
            yield {"conv_id": conv_id, "digest": digest.hexdigest()}

    return _in_batches(hashed(), _DIGEST)


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines.

    The messages stream through the hash in order, so no conversation is held whole.
    """
    lines = messages.select("conv_id", "at", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "line")
            .mapInArrow(_hash_lines, "conv_id long, digest string"))

"""Repair conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept, given another role or deleted, and turns without
text may be inserted anywhere.  What matters of the turns so far is one of four states:
nothing yet, or a last turn by system, user or assistant.

The cheapest edits are found by divide and conquer: costs carried forward from the start
and backward from the end meet in the middle, the best state to cross there is chosen, and
each half is solved on its own.  No table of all turns and states is kept.  The same step
serves two levels.  A long conversation is cut into segments, each summed up as its costs
from state to state; crossings between segments are chosen first, and all segments are then
solved at once on the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainline.llm.storage import store
from chainline.llm.workers import find_package, vectorised

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The role that an inserted or changed turn takes after each state.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Roles that may follow each other, by their initials.
LEGAL_PAIRS = ("su", "ua", "au")

#: A way from each state to each other: its cost, and its place in the order of the ways from the same state.
Step = Sequence[Sequence[tuple[int, int] | None]]


def _ways(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits around a turn from state to state, the first in ASCII order among equals.

    ``turn`` is its role's initial, in upper case if the turn is truncated, or ``-`` if it must go.
    """
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    extra = TRUNCATED * turn.isupper()
    for start in STATES:
        state = start
        for inserted in range(3):  # more insertions than two lead where fewer do
            found = [(state, DELETE, "D")]
            if turn != "-":
                found.append((NEXT[state], REROLE + extra, "R"))
                if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
                    found.append((role, KEEP + extra, "K"))
            for end, cost, letter in found:
                way = (cost + INSERT * inserted, "I" * inserted + letter)
                ways[start, end] = min(way, ways.get((start, end), way))
            state = NEXT[state]
    return ways


@lru_cache(maxsize=None)
def turn_ways(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The ways of a kind of turn; there are nine kinds."""
    return _ways(turn)


@lru_cache(maxsize=None)
def turn_step(turn: str) -> Step:
    ways = turn_ways(turn)
    order = sorted({letters for _, letters in ways.values()})
    return [[(ways[start, end][0], order.index(ways[start, end][1])) if (start, end) in ways else None
             for end in STATES] for start in STATES]


#: Turns that are inserted after the last one, from each state to a complete conversation.
TAIL = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LAST_STEP: Step = [[(INSERT * len(TAIL[state]), len(TAIL[state])), None, None, None] for state in STATES]


def forward(steps: Sequence[Step], first: int, last: int, start: int) -> list[tuple[int, int] | None]:
    """The cost of reaching each state by ``steps[first:last]``, and the order of the edits that do.

    Each step's edits end with one letter that is no insertion, so that of two
    different ways of equally many steps neither begins with the other.  Their order
    thus never changes later, and a number in place of the letters is enough.
    """
    front: list[tuple[int, int] | None] = [None] * len(STATES)
    front[start] = (0, 0)
    for step in steps[first:last] if last - first < len(steps) else steps:
        found = [min(((before[0] + way[0], before[1], way[1]) for before, ways in zip(front, step)
                      if before is not None and (way := ways[end]) is not None), default=None) for end in STATES]
        order = {way: place for place, way in enumerate(sorted({way[1:] for way in found if way is not None}))}
        front = [way and (way[0], order[way[1:]]) for way in found]
    return front


def backward(steps: Sequence[Step], first: int, last: int, end: int) -> list[float]:
    """The cost of getting from each state to ``end`` by ``steps[first:last]``."""
    costs = [0 if state == end else float("inf") for state in STATES]
    for at in range(last - 1, first - 1, -1):
        costs = [min(way[0] + cost for way, cost in zip(ways, costs) if way is not None) for ways in steps[at]]
    return costs


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``, by divide and conquer."""
    states: list[int] = []

    def solve(first: int, last: int, start: int, end: int) -> None:
        if last - first == 1:
            states.append(end)
            return
        middle = (first + last) // 2
        front, back = forward(steps, first, middle, start), backward(steps, middle, last, end)
        crossing = min((way[0] + back[state], way[1], state) for state, way in enumerate(front) if way is not None)[2]
        solve(first, middle, start, crossing)
        solve(middle, last, crossing, end)

    solve(0, len(steps), start, end)
    return states


@lru_cache(maxsize=100_000)
def _segment_costs(turns: str) -> list[list[int]]:
    """For each pair of states the cost of a segment's cheapest edits and their order; -1 where there are none."""
    steps = [turn_step(turn) for turn in turns]
    return [list(way or (-1, -1)) for start in STATES for way in forward(steps, 0, len(steps), start)]


@lru_cache(maxsize=100_000)
def segment_edits(turns: str, start: int, end: int, is_last: bool) -> list[str]:
    """The edits around each turn of a segment; the last turn's include what is inserted after it.

    Each edit is its initial, followed by that of the role it leaves, or by ``-`` if none.
    """
    edits, before = [], start
    states = crossings([turn_step(turn) for turn in turns], start, end)
    for at, (turn, state) in enumerate(zip(turns, states), 1):
        letters, edit = turn_ways(turn)[before, state][1], ""
        if is_last and at == len(turns):
            letters += TAIL[end]
        for letter in letters:
            if letter == "K":
                before = state
            elif letter != "D":
                before = NEXT[before]
            edit += letter + ("-" if letter == "D" else "-sua"[before])
        edits.append(edit)
        before = state
    return edits


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with a growing ``place``, and their ``segment``, a part of one conversation in one task.

    A conversation is ordered by turn, nulls first, then role and text.  The range
    partitioning also looks at these, so that a huge conversation spreads over tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = (turns.select(*order)
              .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id())
              .withColumn("segment", F.struct("conv_id", F.shiftright("place", 33).alias("part"))))
    return store(placed, "turns")  # places must stay as they are


def with_faults(placed: DataFrame) -> DataFrame:
    """Add each turn's first fault: ``blank``, ``duplicate``, ``truncated`` or null."""
    text = F.coalesce("text", F.lit(""))
    seen = ["conv_id", "role", F.md5("text")]
    firsts = placed.groupBy(*seen).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return placed.join(firsts, "place", "left").withColumn("fault", fault).drop("_first")


def _in_order(order: str, value: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(order), F.col(value)))), lambda row: row[value])


def _illegal(before: Column, after: Column) -> Column:
    """How many initials of the first array may not be followed by that of the second, shifted by one."""
    size = F.greatest(F.size(before) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(before, F.lit(1), size), F.slice(after, F.lit(2), size), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin(*LEGAL_PAIRS))).cast("long")


def summed_segments(judged: DataFrame) -> DataFrame:
    """Each segment's kinds of turns in order, its costs from state to state, and its illegal neighbours."""
    costs = vectorised(lambda turns: turns.map(_segment_costs), "array<array<int>>")
    gathered = judged.groupBy("segment").agg(F.min("place").alias("place"), F.array_join(_in_order("place", "kind"), "").alias("kinds"),
                                             _in_order("place", "initial").alias("initials"))
    return gathered.select("segment", "place", "kinds", costs("kinds").alias("costs"), _illegal(F.col("initials"), F.col("initials")).alias("illegal"),
                           F.get("initials", F.lit(0)).alias("head"), F.element_at("initials", -1).alias("tail"))


def joined_segments(segments: DataFrame) -> DataFrame:
    """Each conversation's cost, and the states at which its segments meet.

    A conversation has no more segments than the sort of all turns has tasks.
    """
    def joints(costs: pd.Series) -> pd.DataFrame:
        found = []
        for conversation in costs:
            steps = [[[None if cost < 0 else (cost, order) for cost, order in segment[4 * start:4 * start + 4]]
                      for start in STATES] for segment in conversation]
            steps.append(LAST_STEP)
            found.append((forward(steps, 0, len(steps), NOTHING)[NOTHING][0], crossings(steps, NOTHING, NOTHING)[:-1]))
        return pd.DataFrame(found, columns=["cost", "states"])

    parts = F.array_sort(F.collect_list(F.struct("segment.part", "costs", "illegal", "head", "tail")))
    return (segments.groupBy(F.struct("segment.conv_id").alias("conversation")).agg(parts.alias("parts"))
            .select("conversation", F.col("parts.part").alias("parts"),
                    (F.aggregate("parts.illegal", F.lit(0).cast("long"), lambda a, b: a + b)
                     + _illegal(F.col("parts.tail"), F.col("parts.head"))).alias("illegal"),
                    vectorised(joints, "cost long, states array<int>")(F.col("parts.costs")).alias("joints"))
            .select("conversation", "parts", "illegal", "joints.*"))


def edited_segments(segments: DataFrame, joined: DataFrame) -> DataFrame:
    """The edits around each turn of every segment, all segments at once."""
    ends = (joined.select("conversation", "parts", "states", F.posexplode("parts").alias("_at", "_part"))
            .select(F.struct("conversation.conv_id", F.col("_part").alias("part")).alias("segment"),
                    F.when(F.col("_at") == 0, NOTHING).otherwise(F.get("states", F.col("_at") - 1)).alias("_start"),
                    F.get("states", F.col("_at")).alias("_end"), (F.col("_at") == F.size("parts") - 1).alias("_is_last")))

    def edits(*columns: pd.Series) -> pd.Series:
        return pd.Series([segment_edits(*row) for row in zip(*columns)], dtype=object)

    return segments.join(ends, "segment").select(
        "segment", "place", vectorised(edits, "array<string>")("kinds", "_start", "_end", "_is_last").alias("edits"))


def repaired_turns(judged: DataFrame, edited: DataFrame) -> DataFrame:
    """The turns that the edits leave, each with the edit that made it."""
    # a segment's turns have consecutive places
    edits = edited.select("place", F.posexplode("edits").alias("_at", "_edits")).select(
        (F.col("place") + F.col("_at")).alias("place"), F.regexp_extract_all("_edits", F.lit("([KRI].)")).alias("_edits"))
    edit, made = F.substring("_edit", 1, 1), F.when(F.substring("_edit", 2, 1) == "u", "user").otherwise("assistant")
    return (judged.join(edits, "place").select("conv_id", "place", "role", "text", F.posexplode("_edits").alias("_at", "_edit"))
            .select("conv_id", F.struct("place", F.col("_at").alias("at")).alias("place"),
                    F.when(edit == "K", F.col("role")).otherwise(made).alias("role"),
                    F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), edit.alias("edit")))


def reports(judged: DataFrame, joined: DataFrame, edited: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and the edits that repair it."""
    conversation = F.struct("conv_id").alias("conversation")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy(conversation).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(
        F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    letters = F.regexp_replace(F.array_join("edits", ""), "(.).", "$1")
    audits = (edited.select("segment.*", letters.alias("letters")).groupBy(conversation)
              .agg(F.array_join(_in_order("part", "letters"), "").alias("audit")))
    return counts.join(joined, "conversation").join(audits, "conversation").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report on each.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  A turn without
    text is blank, and no turn may stand beside one without a role; turns without ``conv_id``
    form one conversation.  Exact repeats of a row are duplicates.

    The first result has ``conv_id, place, role, text, edit``, to be ordered by ``place``, a
    pair of numbers; ``edit`` is K for a kept turn, R for one of another role and I for an
    inserted one.  The second has ``conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit``, where ``audit`` holds an initial for each edit, deletions included.
    """
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~F.col("initial").isin("s", "u", "a"), "x")
            .otherwise(F.col("initial")))
    judged = store(with_faults(ordered_turns(turns)).withColumn("initial", initial)
                   .withColumn("kind", F.when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)), "judged-turns")
    segments = store(summed_segments(judged), "segments")
    joined = store(joined_segments(segments), "joined-segments")
    edited = store(edited_segments(segments, joined), "edited-segments")
    return repaired_turns(judged, edited), reports(judged, joined, edited)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, in order of ``place``.

    A hash is a sequence, so one task reads a conversation from end to end, but it
    never holds more than a batch of it.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = sha = None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conversation"], batch["line"]):
                if sha is not None and conversation == current:
                    sha.update(b"\n")
                else:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conversation, hashlib.sha256()
                sha.update(line.encode())
            yield pd.DataFrame(done, columns=["conversation", "sha256"])
        if sha is not None:
            yield pd.DataFrame([(current, sha.hexdigest())], columns=["conversation", "sha256"])

    find_package()
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = (turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "place", line.alias("line"))
             .repartition("conversation").sortWithinPartitions("conversation", "place"))
    return (lines.select("conversation", "line").mapInPandas(digest, "conversation string, sha256 string")
            .select(F.nullif("conversation", F.lit("")).cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256"))

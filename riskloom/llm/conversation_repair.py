"""Repairing the role order of conversations with the fewest edits.

A repaired conversation may start with a system turn and then alternates
between user and assistant, ending with the assistant.  Turns are kept, given
another role or deleted, and empty turns can be inserted; the cheapest edits
are a shortest path through four states, the role of the last turn so far.

Long conversations are cut into chunks that are solved in parallel.  A chunk
computes the costs from its start backwards from a guess of the costs behind
its end.  Costs that differ from the right ones by a constant lead to the same
edits, and after a few turns nearly every guess does.  Chunks for which it
doesn't are run again from what the next chunk has found, in longer and longer
stretches, until all agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.shared import staged
from riskloom.session import shuffle_partitions

#: A chunk holds at most 2 ** CHUNK_BITS turns.
CHUNK_BITS = 12
#: Each pass over the chunks joins this many times longer stretches.
LONGER = 16

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn with the role of this initial, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The user or assistant turn that can follow each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, INSERT, RENAME = 3, 2, 2
#: Least costs behind the last turn: a user turn still needs an answer.
AT_END = (0, 2 * INSERT, INSERT, 0)
UNKNOWN = (0, 0, 0, 0)

#: Turns as letters: the role's initial (o: any other), a capital if the text is cut off, a digit if it must go.
MUST_GO = {"0": "s", "1": "u", "2": "a", "3": "o"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    user, assistant = costs[USER], costs[ASSISTANT]
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


def _edits(turn: str, state: int, behind: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """(edit, cost to the end, state after it) for a turn, without inserts; ``behind`` are the costs after it."""
    yield "D", DELETE + behind[state], state
    if turn not in MUST_GO:
        cut_off = turn.isupper()
        if (kept := AFTER.get(turn.lower(), {}).get(state)) is not None:
            yield "K", cut_off + behind[kept], kept
        yield "R", RENAME + cut_off + behind[NEXT[state]], NEXT[state]


def costs_before(turns: str, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Least costs to the end for each state before every turn, and behind the last."""
    found = [behind]
    for turn in reversed(turns):
        found.append(_with_inserts([min(cost for _, cost, _ in _edits(turn, s, found[-1])) for s in range(4)]))
    return found[::-1]


@lru_cache(50_000)
def start_costs(turns: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    return costs_before(turns, behind)[0]


@lru_cache(50_000)
def trace(turns: str, behind: tuple[int, ...], state: int, last: bool) -> tuple[list[str], list[str], int, int]:
    """Cheapest edits from ``state`` on, the least in ASCII order: (edits, roles, state at the end, cost).

    Each turn has a string of edits, inserts before it included, and the initials of the roles they give (``-``:
    none, ``=``: its own).  Only the ``last`` chunk inserts behind its last turn.
    """
    costs, edits, roles, total = costs_before(turns, behind), [], [], 0

    def insert() -> None:
        nonlocal state, total
        state, total = NEXT[state], total + INSERT
        edits[-1] += "I"
        roles[-1] += "ua"[state == ASSISTANT]

    for i, turn in enumerate(turns):
        edits.append("")
        roles.append("")
        while True:
            at = costs[i][state]
            choices = {edit: after for edit, cost, after in _edits(turn, state, costs[i + 1]) if cost == at}
            if "D" not in choices and INSERT + costs[i][NEXT[state]] == at:
                insert()
                continue
            edit = min(choices)
            total += {"D": DELETE, "K": 0, "R": RENAME}[edit] + (edit != "D" and turn.isupper())
            state = choices[edit]
            edits[-1] += edit
            roles[-1] += {"D": "-", "K": "=", "R": "ua"[state == ASSISTANT]}[edit]
            break
    while last and state in (SYSTEM, USER):
        insert()
    return edits, roles, state, total


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def _place(turns: DataFrame) -> DataFrame:
    """Turns in order, written once: ``place`` rises over all conversations and ``chunk`` is a stretch of places."""
    spark = turns.sparkSession
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("copy", F.monotonically_increasing_id())
            .repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order).drop("copy"))
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    return staged(rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS)), "conversation_turns")


def _with_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``, the first that a turn has: blank, duplicate of an earlier turn, or truncated."""
    same = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    rows = rows.withColumn("same", same)
    repeated = (rows.groupBy("conv_id", "same").agg(F.min("place").alias("earliest"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return rows.join(repeated, ["conv_id", "same"], "left").withColumn(
        "fault", F.when(last == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")).drop("same", "earliest")


def _chunks(rows: DataFrame) -> DataFrame:
    """One row for each conversation and chunk: its turns as letters, and how many chunks follow and precede it."""
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(kind, "suao", "0123"))
              .when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind))
    chunks = rows.groupBy("conv_id", "chunk").agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.withColumn("turns", F.array_join("turns.letter", ""))
    return staged(chunks.withColumns({
        "before": F.row_number().over(order) - 1, "after": F.row_number().over(order.orderBy(F.desc("chunk"))) - 1,
        "previous": F.coalesce(F.lag(F.substring("turns", -1, 1)).over(order), F.lit(""))}), "conversation_chunks")


def _settled_costs(cut: DataFrame) -> DataFrame:
    """``cut`` chunks with ``behind``, the costs behind each up to a constant."""
    kind = "conv_id long, chunk long, turns string, after int, behind array<int>, found array<int>"

    def stretch(span: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            of, later = None, None
            for batch in batches:
                behind, found = [], []
                for conv, after, turns, guess in zip(*(batch[c].to_pylist() for c in ("conv_id", "after", "turns", "behind"))):
                    costs = later if of == (conv, after // span) else tuple(guess)
                    of, later = (conv, after // span), _level(start_costs(turns, _level(costs)))
                    behind.append(_level(costs))
                    found.append(later)
                yield pa.RecordBatch.from_pydict({
                    **{c: batch[c] for c in ("conv_id", "chunk", "turns", "after")},
                    "behind": pa.array(behind, pa.list_(pa.int32())), "found": pa.array(found, pa.list_(pa.int32()))})
        return run

    end, guess = (F.array(*map(F.lit, c)) for c in (AT_END, UNKNOWN))
    chunks, span = cut.select("conv_id", "chunk", "turns", "after", F.when(F.col("after") == 0, end).otherwise(guess).alias("behind")), 1
    next_found = F.lag("found").over(Window.partitionBy("conv_id").orderBy("after"))
    while True:
        runs = (chunks.repartition("conv_id", F.floor(F.col("after") / span))
                .sortWithinPartitions("conv_id", "after").mapInArrow(stretch(span), kind))
        chunks = staged(runs.withColumn("next", F.coalesce(next_found, "behind")), "conversation_costs")
        if chunks.where("next != behind").isEmpty():
            return chunks.select("conv_id", "chunk", "behind")
        chunks, span = chunks.withColumn("behind", F.col("next")).drop("found", "next"), span * LONGER


def _stitched_states(cut: DataFrame) -> DataFrame:
    """(conv_id, chunk, state): the state in which each chunk starts, from where its predecessors end."""

    def ends(turns: pa.Array, behind: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([[trace(t, tuple(b), s, a == 0)[2] for s in range(4)]
                         for t, b, a in zip(turns.to_pylist(), behind.to_pylist(), after.to_pylist())], pa.list_(pa.int32()))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, state = None, START
        for batch in batches:
            states = []
            for conv, end in zip(batch["conv_id"].to_pylist(), batch["ends"].to_pylist()):
                of, state = conv, state if conv == of else START
                states.append(state)
                state = end[state]
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "chunk": batch["chunk"], "state": pa.array(states, pa.int32())})

    ended = cut.select("conv_id", "chunk", F.arrow_udf(ends, "array<int>")("turns", "behind", "after").alias("ends"))
    return (ended.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(follow, "conv_id long, chunk long, state int"))


def _trace_chunks(turns: pa.Array, behind: pa.Array, state: pa.Array, after: pa.Array, previous: pa.Array) -> pa.Array:
    rows = []
    for t, b, s, a, p in zip(*(x.to_pylist() for x in (turns, behind, state, after, previous))):
        edits, roles, _, cost = trace(t, tuple(b), s, a == 0)
        initials = [MUST_GO.get(x, x.lower()) for x in p + t]
        illegal = sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:]))
        rows.append({"edits": edits, "roles": roles, "cost": cost, "illegal": illegal})
    return pa.array(rows, pa.struct([("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string())), ("cost", pa.int64()),
                                     ("illegal", pa.int64())]))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, repaired) for ``turns`` (conv_id long, turn, role, text).

    ``summary`` has a row for each conversation: ``gaps`` in its turn numbers, turns whose first fault is ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` neighbours by role, the ``cost`` of the edits and their initials in
    order, ``audit`` (Delete, Insert, Keep, Rerole).  ``repaired`` holds the repaired turns (conv_id, place, part,
    role, text), in the order of place and part.

    Turns with equal numbers are ordered by role and text.  Null roles and texts count as empty, turns without a
    number come first, and rows without conv_id belong to no conversation and are left out.
    """
    rows = _place(turns)
    chunks = _chunks(_with_faults(rows))
    # Few conversations are cut: at most one at each border between chunks.
    cut = chunks.where("before + after > 0")
    cut = cut.join(_settled_costs(cut), ["conv_id", "chunk"])
    cut = cut.join(_stitched_states(cut), ["conv_id", "chunk"])
    whole = chunks.where("before + after = 0").withColumns({"behind": F.array(*map(F.lit, AT_END)), "state": F.lit(START)})
    traced = whole.unionByName(cut).withColumn(
        "done", F.arrow_udf(_trace_chunks, "edits array<string>, roles array<string>, cost long, illegal long")(
            "turns", "behind", "state", "after", "previous"))
    traced = staged(traced.select("conv_id", "chunk", "place", "blank", "duplicate", "truncated", "done.*"), "conversation_edits")

    numbers = (rows.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id")
               .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
    pieces = F.array_sort(F.collect_list(F.struct("chunk", F.array_join("edits", "").alias("edits"))))
    summary = (traced.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                                             F.array_join(pieces["edits"], "").alias("audit"))
               .join(numbers, "conv_id", "left").withColumn("gaps", F.coalesce("gaps", F.lit(0))))

    edited = (traced.select("place", F.posexplode(F.arrays_zip("edits", "roles")).alias("at", "turn"))
              .select((F.col("place") + F.col("at")).alias("place"), "turn.*"))
    parts = (rows.join(edited, "place")
             .withColumn("part", F.explode(F.sequence(F.lit(1), F.length("edits")))))
    edit, role = (F.substring(F.col(c), F.col("part"), F.lit(1)) for c in ("edits", "roles"))
    repaired = parts.where(edit != "D").select(
        "conv_id", "place", "part", F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
    return summary, repaired


def digest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation's ``role:text`` lines; each streams through one task, never held whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, running = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv != of:
                    if running:
                        done.append((of, running.hexdigest()))
                    of, running = conv, hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
            yield result(done)
        yield result([(of, running.hexdigest())] if running else [])

    def result(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], pa.int64()),
                                           "sha256": pa.array([h for _, h in done], pa.string())})

    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .mapInArrow(digest, "conv_id long, sha256 string"))

"""Repair of chat transcripts: the cheapest edits after which a conversation alternates between user and assistant.

A repaired conversation is empty, or has an optional system turn followed by pairs of a user and an assistant turn.
Turns can be kept (K), given the other role (R), deleted (D) or inserted (I). A depth-first search with an explicit
stack finds the edits: it leaves a branch when its cost and a lower bound for the turns that remain exceed the best
repair found, or when another way to the same turn and state was better.

Long conversations are searched in segments, from every state at a segment's start to every state at its end, and the
best chain of segments is chosen afterwards. So a conversation may be far longer than what one task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.ordering import map_groups, number_rows
from cadenza.session import cut_lineage

SPACES = "\\x20\\x09-\\x0D"
START, SYSTEM, USER, ASSISTANT = range(4)  # what a repaired conversation ends with so far
DONE = (START, ASSISTANT)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; keeping a turn is free, unless its text breaks off
SEGMENT = 64  # turns that are searched together

Repair = tuple[int, str]  # cost and edits


def answer(state: int) -> int:
    """The state after the turn that must follow, if it isn't a system turn."""
    return ASSISTANT if state == USER else USER


def keep(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role has this initial, or none if it can't stand there."""
    after = AFTER.get(initial)
    if after == SYSTEM:
        return SYSTEM if state == START else None
    return after if after == answer(state) else None


def search(turns: list[tuple[str, str]], start: int = START, ends: tuple[int, ...] = DONE, last: bool = True) -> Repair | None:
    """The cheapest edits, of equal ones the least in ASCII order, from state ``start`` to one of ``ends``.

    ``turns`` are pairs of a role's initial and a fault: 'blank', 'duplicate', 'truncated' or ''. Only the ``last``
    segment may end with inserted turns.
    """
    # The suffix bounds let each turn take its cheapest edit, whatever stands beside it.
    bounds = [0]
    for _, fault in reversed(turns):
        bounds.append(bounds[-1] + (DELETE if fault else 0))
    bounds.reverse()
    best: Repair | None = None
    reached: list[dict[int, Repair]] = [{} for _ in range(len(turns) + 1)]
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if best and (cost + bounds[at] > best[0] or (cost + bounds[at] == best[0] and edits > best[1][: len(edits)])):
            continue
        if state in reached[at] and reached[at][state] <= (cost, edits):
            continue
        reached[at][state] = (cost, edits)
        if at == len(turns) and state in ends and (best is None or (cost, edits) < best):
            best = (cost, edits)
        ways = [(at, answer(state), cost + INSERT, edits + "I")] if at < len(turns) or last else []
        if at < len(turns):
            initial, fault = turns[at]
            ways.append((at + 1, state, cost + DELETE, edits + "D"))
            if fault not in ("blank", "duplicate"):
                stays = cost + (UNFINISHED if fault else 0)
                ways.append((at + 1, answer(state), stays + REROLE, edits + "R"))
                kept = keep(state, initial)
                if kept is not None:
                    ways.append((at + 1, kept, stays, edits + "K"))
        # The most promising way is taken first.
        stack += sorted(ways, key=lambda w: (w[2] + bounds[w[0]], w[3]), reverse=True)
    return best


def faults(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text) in order, with ``place``, ``initial`` (of the role) and ``fault``."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = number_rows(rows, F.col("conv_id"), order, "place").withColumn("digest", F.sha2("text", 256))
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("seen"), F.count("*").alias("copies")).where(
        "copies > 1").toDF("c", "r", "d", "seen", "copies")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(F.col("place") > F.col("seen"), "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{SPACES}]*\\z"), "truncated").otherwise("")
    )
    return placed.join(firsts, same, "left").select(
        "conv_id", "turn", "role", "text", "place", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


PIECE = ("segment long, start int, cost long, edits string, illegal long, blank long, duplicate long, truncated long, "
         "turns long, least long, greatest long")
PIECE_NAMES = [part.split()[0] for part in PIECE.split(", ")]


def segment_repairs(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """The cheapest edits of a segment from each state before it to each state after it, beside what is wrong with it."""
    rows = list(rows)
    ahead = rows[-1]["ahead"]  # the next segment's first turn, which only shows what follows
    own = rows[:-1] if ahead else rows
    pairs = [a["initial"] + b["initial"] for a, b in zip(rows, rows[1:])]
    kinds = [r["fault"] for r in own]
    numbers = [r["turn"] for r in rows] + ([] if ahead else [None])
    known = [n for n in numbers[: len(own)] if n is not None]
    # Turns are in order, so a number is counted where it is seen last.
    wrong = (sum(p not in ("su", "ua", "au") for p in pairs), *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
             sum(a is not None and a != b for a, b in zip(numbers, numbers[1:])), min(known, default=None), max(known, default=None))
    turns = [(r["initial"], r["fault"]) for r in own]
    for start in range(4) if key[1] else (START,):
        for end in range(4) if ahead else (None,):
            found = search(turns, start, DONE if end is None else (end,), last=end is None)
            if found:
                yield (*key, start, *found, *wrong, end)


def best_chain(key: tuple, ways: Iterator[dict]) -> Iterator[tuple]:
    """The cheapest chain of segment repairs, one row for each segment."""
    # By the state reached: the cost, how the edits so far rank in ASCII order, and the chain that led there. Edits up
    # to a segment's end never begin others of the same turns, so their order decides that of all that follows.
    reached = {START: (0, 0, None)}
    for _, options in groupby(ways, key=itemgetter("segment")):
        found = {}
        for way in options:
            if way["start"] in reached:
                cost, rank, chain = reached[way["start"]]
                option = (cost + way["cost"], rank, way["edits"])
                if way["stop"] not in found or option < found[way["stop"]][0]:
                    found[way["stop"]] = (option, (way, chain))
        ranks = sorted((option[1:], stop) for stop, (option, _) in found.items())
        reached = {stop: (found[stop][0][0], rank, found[stop][1]) for rank, (_, stop) in enumerate(ranks)}
    chain = reached[None][2]
    while chain:
        way, chain = chain
        yield (*key, *(way[name] for name in PIECE_NAMES))


def apply_edits(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
    """A segment's repaired turns; its edits come first."""
    plan = next(rows)
    state, step = plan["start"], 0
    for edit in plan["edits"]:
        row = next(rows) if edit != "I" else {"turn": None, "role": None, "text": ""}
        if edit == "D":
            continue
        state = AFTER[row["role"][0]] if edit == "K" else answer(state)
        yield (*key, step, edit, row["turn"], row["role"] if edit == "K" else ROLE[state], row["text"])
        step += 1


class Repaired(NamedTuple):
    """``report``: per conversation ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` neighbours, the repair's ``cost`` and ``audit`` (its edits in order).
    ``turns``: the repaired turns, ordered by ``segment`` and ``step`` within ``conv_id``, with their ``edit``."""

    report: DataFrame
    turns: DataFrame


def repair(rows: DataFrame, segment: int = SEGMENT) -> Repaired:
    """Find the cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text; others are ignored).

    Turns are taken by number, those without one first, then by role and text. A null role or text counts as one space,
    so such a text is blank. Of repeated rows all but the first are duplicates. Rows without a conv_id form one
    conversation. A role counts by its first letter; one that is neither s, u nor a must be changed or deleted. An
    empty table gives empty results. The edits of one conversation must fit into one value.
    """
    key = rows.schema["conv_id"].dataType.simpleString()
    turns = cut_lineage(faults(rows)).withColumn("segment", F.floor(F.col("place") / segment))
    shown = F.when((F.col("place") > 0) & (F.col("place") % segment == 0), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    slim = turns.select("conv_id", "segment", "place", "turn", "initial", "fault", F.explode(shown).alias("ahead")).withColumn(
        "segment", F.col("segment") - F.col("ahead").cast("int"))
    ways = map_groups(slim, ["conv_id", "segment"], ["place"], f"conv_id {key}, {PIECE}, stop int", segment_repairs)
    chosen = cut_lineage(map_groups(ways, ["conv_id"], ["segment"], f"conv_id {key}, {PIECE}", best_chain))
    total = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    parts = F.array_sort(F.collect_list(F.struct("segment", "edits")))
    report = chosen.groupBy("conv_id").agg(
        F.coalesce(F.max("greatest") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"), *total,
        F.array_join(F.transform(parts, lambda p: p["edits"]), "").alias("audit"))
    plans = chosen.select("conv_id", "segment", F.lit(-1).cast("long").alias("place"), "start", "edits")
    both = turns.select("conv_id", "segment", "place", "turn", "role", "text").unionByName(plans, allowMissingColumns=True)
    repaired = map_groups(both, ["conv_id", "segment"], ["place"],
                          f"conv_id {key}, segment long, step long, edit string, turn long, role string, text string", apply_edits)
    return Repaired(report, repaired)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Per conversation ``sha256`` of its repaired turns, each as ``role:text``, joined by line ends.

    Turns are hashed one after the other, so a long conversation isn't held in memory.
    """
    def digest(key: tuple, rows: Iterator[dict]) -> Iterator[tuple]:
        sha = sha256()
        for i, row in enumerate(rows):
            sha.update(f"{chr(10) if i else ''}{row['role']}:{row['text']}".encode())
        yield (*key, sha.hexdigest())

    key = turns.schema["conv_id"].dataType.simpleString()
    return map_groups(turns, ["conv_id"], ["segment", "step"], f"conv_id {key}, sha256 string", digest)

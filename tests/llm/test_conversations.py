"""Repair of conversations. All turns are made up for the tests."""

import random
from hashlib import sha256
from itertools import product

from cadenza.llm import conversations as c

FAULTS = ("", "", "", "blank", "duplicate", "truncated")
TEXTS = {"": "All is said.", "blank": " \t", "duplicate": "All is said.", "truncated": "And then"}


def price(turns, audit):
    """The cost of applying ``audit``, or none if it can't be applied or leaves a wrong order of roles."""
    state, cost, rest = c.START, 0, list(turns)
    for edit in audit:
        if edit == "I":
            state, cost = c.answer(state), cost + 5
            continue
        if not rest:
            return None
        initial, fault = rest.pop(0)
        if edit == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate"):
            return None
        state = c.keep(state, initial) if edit == "K" else c.answer(state)
        if state is None:
            return None
        cost += (edit == "R") + 5 * (fault == "truncated")
    return None if rest or state not in c.DONE else cost


def by_states(turns):
    """The cheapest repair by a table of all states after each turn."""
    table = {c.START: (0, "")}

    def insert():
        for _ in range(2):
            for state, (cost, audit) in list(table.items()):
                after, option = c.answer(state), (cost + 5, audit + "I")
                table[after] = min(table.get(after, option), option)

    for initial, fault in turns:
        insert()
        found = {}
        for state, (cost, audit) in table.items():
            options = [(state, cost + 2, "D")]
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                options += [(c.answer(state), stays + 1, "R"), (c.keep(state, initial), stays, "K")]
            for after, total, edit in options:
                if after is not None:
                    found[after] = min(found.get(after, (total, audit + edit)), (total, audit + edit))
        table = found
    insert()
    return min(table[s] for s in c.DONE if s in table)


def random_turns(rng, n):
    return [(rng.choice("uuaasx"), rng.choice(FAULTS)) for _ in range(n)]


def test_search_equals_all_audits():
    rng = random.Random(5)
    for n in (0, 1, 2, 3):
        audits = ["".join(a) for size in range(n, n + 3) for a in product("DIKR", repeat=size)]
        for _ in range(25):
            turns = random_turns(rng, n)
            costs = {a: price(turns, a) for a in audits}
            assert c.search(turns) == min((cost, a) for a, cost in costs.items() if cost is not None)


def test_search_equals_a_table_of_states():
    rng = random.Random(6)
    for n in (5, 8, 20, 64):
        for _ in range(20):
            turns = random_turns(rng, n)
            assert c.search(turns) == by_states(turns)


def rows_of(conv_id, turns):
    names = {"u": "user", "a": "assistant", "s": "system", "x": "xylophone"}
    return [(conv_id, i, names[initial], f"{i} {TEXTS[fault]}" if fault in ("", "truncated") else " ") for i, (initial, fault) in enumerate(turns)]


def test_long_conversations_are_repaired_across_segments(spark):
    rng = random.Random(7)
    planned = {k: [(i, f if f != "duplicate" else "blank") for i, f in random_turns(rng, n)] for k, n in enumerate((1, 7, 8, 9, 40, 300))}
    rows = spark.createDataFrame([r for k, turns in planned.items() for r in rows_of(k, turns)],
                                 "conv_id long, turn long, role string, text string")
    found = c.repair(rows, segment=8)
    got = {r.conv_id: r for r in found.report.collect()}
    for k, turns in planned.items():
        assert (got[k].cost, got[k].audit) == by_states(turns)
        initials = [i for i, _ in turns]
        assert got[k].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[k].blank == sum(f == "blank" for _, f in turns) and got[k].gaps == 0
    lines = {k: [] for k in planned}
    for r in found.turns.orderBy("conv_id", "segment", "step").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for text in lines.values():
        roles = "".join(line[0] for line in text).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)
    digests = {r.conv_id: r.sha256 for r in c.transcript_digests(found.turns).collect()}
    assert digests == {k: sha256("\n".join(text).encode()).hexdigest() for k, text in lines.items() if text}


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, place string, segment int, fault string"
    rows = [
        (1, None, "user", "Hello.", "x", 1, "x"), (1, 3, "assistant", "Hello!", "x", 1, "x"), (1, 3, "assistant", "Hello!", "x", 1, "x"),
        (2, None, None, None, None, None, None),
        (None, 1, "user", "Who?", None, 1, None), (None, 5, "assistant", "You. " * 20_000, None, 1, None),
    ]
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
           for r in c.repair(spark.createDataFrame(rows, schema)).report.collect()}
    assert got == {1: (0, 0, 1, 0, 1, 2, "KKD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (3, 0, 0, 0, 0, 0, "KK")}
    empty = c.repair(spark.createDataFrame([], schema))
    assert empty.report.count() == empty.turns.count() == c.transcript_digests(empty.turns).count() == 0

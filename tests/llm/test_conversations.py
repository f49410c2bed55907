"""Repair of conversations against a search through all edits; all turns are made up for the tests."""

import hashlib
import itertools
import random

from chainline.llm import conversations as repair

NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}


def all_repairs(turns, state="", cost=0, audit="", made=()):
    """Every way to repair ``turns``, pairs of initial and fault, as cost, audit and roles left."""
    if not turns and state in ("", "a"):
        yield cost, audit, made
    if audit[-2:] != "II":
        role = NEXT_ROLE[state]
        yield from all_repairs(turns, role, cost + 2, audit + "I", (*made, role))
    if turns:
        (role, fault), rest = turns[0], turns[1:]
        yield from all_repairs(rest, state, cost + 3, audit + "D", made)
        if fault != "gone":
            extra = fault == "truncated"
            yield from all_repairs(rest, NEXT_ROLE[state], cost + 2 + extra, audit + "R", (*made, NEXT_ROLE[state]))
            if role == NEXT_ROLE[state] or (role == "s" and state == ""):
                yield from all_repairs(rest, role, cost + extra, audit + "K", (*made, role))


def kind(turn):
    role, fault = turn
    return "-" if fault == "gone" else role.upper() if fault == "truncated" else role


def solved(kinds, cuts=()):
    """Cost, audit and roles by the library, with the turns cut into segments."""
    bounds = [0, *cuts, len(kinds)]
    parts = [kinds[a:b] for a, b in itertools.pairwise(bounds) if a < b]
    steps = [[[None if way[0] < 0 else tuple(way) for way in repair._segment_costs(part)[4 * s:4 * s + 4]] for s in range(4)] for part in parts]
    steps.append(repair.LAST_STEP)
    states = [0, *repair.crossings(steps, 0, 0)]
    edits = [edit for at, part in enumerate(parts) for edit in repair.segment_edits(part, states[at], states[at + 1], at == len(parts) - 1)]
    script = "".join(edits)
    return repair.forward(steps, 0, len(steps), 0)[0][0], script[::2], tuple(script[1::2].replace("-", ""))


def test_cheapest_repair_equals_a_search_through_all():
    rng = random.Random(5)
    turns = list(itertools.product("suax", ("", "truncated", "gone")))
    for size, count in ((1, 12), (2, 144), (3, 300), (4, 60), (5, 12)):
        for conversation in (itertools.product(turns, repeat=size) if size < 3 else (rng.choices(turns, k=size) for _ in range(count))):
            expected = min(all_repairs(tuple(conversation)))
            kinds = "".join(map(kind, conversation))
            assert solved(kinds) == expected, conversation
            assert solved(kinds, [rng.randint(0, size)]) == expected, conversation


def test_segments_make_no_difference_to_long_conversations():
    rng = random.Random(6)
    kinds = "".join(rng.choices("suaxSUAX-", weights=[1, 9, 9, 1, 1, 2, 2, 1, 3], k=3000))
    whole = solved(kinds)
    assert whole == solved(kinds, sorted(rng.sample(range(3000), 40))) == solved(kinds, range(1, 3000))


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    left, reports = repair.repair_conversations(turns)
    lines = {}
    for row in left.orderBy("conv_id", "place").collect():
        lines.setdefault(row.conv_id, []).append((row.edit, row.role, row.text))
    return lines, {row.conv_id: row for row in reports.collect()}, left


def test_repaired_turns_and_reports(spark):
    lines, reports, left = repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Why?"),
        (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 2, "user", "Three."), (2, 3, "assistant", "Four.\n"),
        (3, 5, "user", " \t"), (3, None, "user", None), (4, 0, None, "What?"), (4, 1, "assistant", "That."),
        (None, 0, "user", "Who?"), (None, None, "system", "Be short.")])
    assert lines[1] == [("K", "user", "Hello."), ("K", "assistant", "Hello!"), ("K", "user", "Why?"), ("I", "assistant", "")]
    assert tuple(reports[1])[1:] == (2, 0, 1, 0, 1, 5, "KKDKI")
    assert lines[2] == [("K", "user", "One."), ("R", "assistant", "Two"), ("K", "user", "Three."), ("K", "assistant", "Four.\n")]
    assert tuple(reports[2])[1:] == (0, 0, 0, 1, 2, 3, "KRKK")
    assert 3 not in lines and tuple(reports[3])[1:] == (0, 2, 0, 0, 1, 6, "DD")
    assert lines[4] == [("R", "user", "What?"), ("K", "assistant", "That.")]
    assert lines[None] == [("K", "system", "Be short."), ("K", "user", "Who?"), ("I", "assistant", "")]
    digests = {row.conv_id: row.sha256 for row in repair.transcript_digests(left).collect()}
    assert set(digests) == {1, 2, 4, None}
    assert digests[4] == hashlib.sha256(b"user:What?\nassistant:That.").hexdigest()


def test_one_huge_conversation_among_small_ones(spark):
    rng = random.Random(7)
    rows = [(1, turn, rng.choice(["user", "assistant"]), f"Turn {turn % 3900}.") for turn in range(4000)]
    rows += [(number, turn, ("user", "assistant")[turn % 2], f"{turn}.") for number in range(2, 200) for turn in range(4)]
    lines, reports, _ = repaired(spark, rows)
    kinds = "".join("-" if (role, text) in {(r, t) for _, _, r, t in rows[:turn]} else role[0]
                    for _, turn, role, text in rows[3900:4000])
    kinds = "".join(role[0] for _, _, role, _ in rows[:3900]) + kinds
    cost, audit, roles = solved(kinds)
    assert (reports[1].cost, reports[1].audit) == (cost, audit)
    assert "".join(role[0] for _, role, _ in lines[1]) == "".join(roles)
    assert all(reports[number].audit == "KKKK" for number in range(2, 200))


def test_no_turns(spark):
    lines, reports, left = repaired(spark, [])
    assert not lines and not reports and not repair.transcript_digests(left).collect()

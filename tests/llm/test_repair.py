"""Conversation repair against all possible edits, on made-up and deliberately broken turns."""

import itertools
import random
import re
from collections import defaultdict

from seisflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Try every edit of every turn with up to two insertions at every place."""
    found, best = faults(turns), None
    places = [["", "I", "II"]] * (len(turns) + 1)
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else "DKR" for f in found]):
        for added in itertools.product(*places):
            audit = "".join(a + e for a, e in zip(added, [*edits, ""]))
            cost = sum({"D": 2, "K": 0, "R": 1, "I": 5}[x] for x in audit) + 5 * sum(
                f == "truncated" and e != "D" for f, e in zip(found, edits))
            if best and (cost, audit) >= best[:2]:
                continue
            own, out = iter(turns), []
            for letter in audit:
                role, text = ("", "") if letter == "I" else next(own)
                if letter in "IR":
                    role = NAMES["a" if out and out[-1][0][:1] == "u" else "u"]
                if letter != "D":
                    out.append((role, text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, out
    return best


def made_up(n, most):
    draw = random.Random(n)
    return {c: [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                 draw.choice(["Yes.", "No!", "Why?", "cut of", " ", f"{c}."])) for _ in range(draw.randint(1, most))]
            for c in range(n)}


def test_cheapest_edits(spark):
    conversations = made_up(60, 4)
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    after = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        assert r.place == len(after[r.conv_id])
        after[r.conv_id].append((r.role, r.text))
    for r in report.collect():
        turns = conversations[r.conv_id]
        cost, audit, out = cheapest(turns)
        assert (r.cost, r.audit, after[r.conv_id]) == (cost, audit, out)
        found = faults(turns)
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [t[0][0] for t in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_slices_give_what_whole_conversations_give(spark, monkeypatch):
    conversations = made_up(20, 30) | {99: made_up(1, 1)[0] * 5 + made_up(300, 3)[7] * 40}
    rows = [(c, i // 2, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = [sorted(f.collect()) for f in repair.repair_conversations(turns)]
    monkeypatch.setattr(repair, "SLICE", 3)
    assert [sorted(f.collect()) for f in repair.repair_conversations(turns.repartition(6))] == want


def test_gaps_nulls_and_no_turns(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (2, None, None, None),
         (None, 1, "user", "Lost."), (3, None, "assistant", "So?")], SCHEMA)
    report, repaired = repair.repair_conversations(turns)
    assert sorted(map(tuple, report.collect())) == [
        (1, 3, 0, 1, 0, 1, 2, "KKD"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 0, 0, 2, "D")]
    assert sorted(map(tuple, repaired.collect())) == [(1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Yes.", "K")]
    assert [f.count() for f in repair.repair_conversations(turns.limit(0))] == [0, 0]

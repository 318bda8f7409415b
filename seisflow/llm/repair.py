"""Repair the order of roles in conversations at the least cost, by lightest derivations.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. "The first i turns are edited and the last role kept is r" is an item;
an edit of the next turn, or an inserted turn, derives another item from it. An agenda pops
items in order of cost, turns covered and edits so far. No edit lowers that order, so an item
is final when it is first popped.

Turns are sorted by conversation over all tasks and cut into slices, so that no conversation
must fit in one. A slice is solved for every role that may come before it, and the
slices of a conversation are then chained by the same rule.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.llm.common import SPACES, named, stored

#: Most turns in a slice, and most characters before its last turn.
SLICE, SLICE_CHARS = 500, 1 << 22
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The role that must follow each; "" is the beginning, where a system turn may be kept too.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
WAYS = "ways array<struct<enter:string,leave:string,cost:bigint,audit:string>>"
SLICED = [("begins", pa.string()), ("ends", pa.string()), ("illegal", pa.int64()),
          ("ways", pa.list_(pa.struct([("enter", pa.string()), ("leave", pa.string()), ("cost", pa.int64()),
                                       ("audit", pa.string())]))),
          ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", pa.int64())])))]
STEPS = [("part", pa.int32()), ("number", pa.int64()), ("place", pa.int64()), ("enter", pa.string()),
         ("audit", pa.string())]


def lightest(turns: list[dict], enter: str) -> dict[str, tuple[int, str]]:
    """Cost and edits of the best repair of ``turns`` after the role ``enter``, by last role.

    A turn has role, fault and copies; copies after the first are deleted. Of equal
    costs the smaller string of edits (D, I, K, R) wins.
    """
    agenda, final = [(0, 0, "", enter)], {}
    while agenda:
        cost, at, audit, last = heappop(agenda)
        if (at, last) in final:
            continue
        final[at, last] = cost, audit
        wanted = NEXT[last]
        heappush(agenda, (cost + INSERT, at, audit + "I", wanted))
        if at == len(turns):
            continue
        turn = turns[at]
        more = turn["copies"] - 1
        edits = [("D", DELETE, last)]
        if turn["fault"] not in ("blank", "duplicate"):
            left = TRUNCATED if turn["fault"] else 0
            edits.append(("R", REROLE + left, wanted))
            own = turn["role"][:1]
            if own == wanted or (last, own) == ("", "s"):
                edits.append(("K", KEEP + left, own))
        for letter, price, leave in edits:
            heappush(agenda, (cost + price + more * DELETE, at + 1, audit + letter + "D" * more, leave))
    return {last: best for (at, last), best in final.items() if at == len(turns)}


def chained(slices: list[dict]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost over all slices of a conversation, and (role before, edits) for each."""
    best = {"": (0, "", [])}
    for part in slices:
        found = {}
        for way in part["ways"]:
            if way["enter"] in best:
                cost, audit, steps = best[way["enter"]]
                own = cost + way["cost"], audit + way["audit"], [*steps, (way["enter"], way["audit"])]
                found[way["leave"]] = min(found.get(way["leave"], own), own)
        best = found
    cost, _, steps = min(best[last] for last in ("", "a") if last in best)
    return cost, steps


def repaired(turns: list[dict], last: str, audit: str):
    """(role, text, edit) of each turn that stays or is inserted."""
    turns, skip, turn = iter(turns), 0, None
    for letter in audit:
        if letter != "I":
            if skip:
                skip -= 1
                continue
            turn = next(turns)
            skip = turn["copies"] - 1
        if letter == "D":
            continue
        last = turn["role"][:1] if letter == "K" else NEXT[last]
        yield turn["role"] if letter == "K" else ROLES[last], "" if letter == "I" else turn["text"], letter


def judged_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with their number of copies and their first fault."""
    rows = (turns.where(named(conv_id).isNotNull())
            .select(named(conv_id).alias("conv_id"), named(turn).alias("turn"),
                    F.coalesce(named(role), F.lit("")).alias("role"), F.coalesce(named(text), F.lit("")).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("digest", F.sha2("text", 256)))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    end = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    return rows.join(first, ["conv_id", "role", "digest"]).select(
        "conv_id", "turn", "role", "text", "copies",
        F.when(end == "", "blank").when(~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated").alias("fault"))


def _slices(rows: DataFrame) -> DataFrame:
    """Neighbouring turns of a conversation, with the best ways through them."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]

    def made(own, inside):
        initials = [t["role"][:1] for t in own]
        return {"conv_id": own[0]["conv_id"], "begins": initials[0], "ends": initials[-1],
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                + sum(t["copies"] - 1 for t in own),
                "ways": [{"enter": enter, "leave": leave, "cost": cost, "audit": audit}
                         for enter in (NEXT if inside else [""])
                         for leave, (cost, audit) in lightest(own, enter).items()],
                "turns": [{k: t[k] for k in ("role", "text", "copies")} for t in own]}

    def cut(batches):
        part, number, schema = TaskContext.get().partitionId(), 0, None
        own, chars, inside = [], 0, True  # a range may begin within a conversation

        def written(slices):
            nonlocal number
            for one in slices:
                one |= {"part": part, "number": number}
                number += 1
            return pa.RecordBatch.from_pylist(slices, schema=schema)

        for batch in batches:
            schema, done = pa.schema([("part", pa.int32()), ("number", pa.int64()), batch.schema.field("conv_id"), *SLICED]), []
            for turn in batch.to_pylist():
                other = own and own[0]["conv_id"] != turn["conv_id"]
                if other or len(own) == SLICE or chars > SLICE_CHARS:
                    done.append(made(own, inside))
                    own, chars, inside = [], 0, not other
                own.append(turn)
                chars += len(turn["text"])
            if done:
                yield written(done)
        if own:
            yield written([made(own, inside)])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"part int, number bigint, conv_id {kind}, begins string, ends string, illegal bigint, {WAYS}, "
             "turns array<struct<role:string,text:string,copies:bigint>>"), "slices")


def _chosen(slices: DataFrame) -> DataFrame:
    """For each conversation: illegal, cost, audit and the edits of each slice."""
    listed = slices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "part", "number", "begins", "ends", "illegal", "ways"))).alias("slices"))

    def choose(batches):
        for batch in batches:
            costs, audits, illegal, steps = [], [], [], []
            for own in batch.column("slices").to_pylist():
                cost, edits = chained(own)
                costs.append(cost)
                audits.append("".join(audit for _, audit in edits))
                illegal.append(sum(s["illegal"] for s in own) + sum(
                    a["ends"] + b["begins"] not in ("su", "ua", "au") for a, b in zip(own, own[1:])))
                place, found = 0, []
                for one, (enter, audit) in zip(own, edits):
                    found.append({"part": one["part"], "number": one["number"], "place": place, "enter": enter, "audit": audit})
                    place += len(audit) - audit.count("D")
                steps.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                 pa.array(audits, pa.string()), pa.array(steps, pa.list_(pa.struct(STEPS)))],
                ["conv_id", "illegal", "cost", "audit", "steps"])

    kind = slices.schema["conv_id"].dataType.simpleString()
    return stored(listed.mapInArrow(
        choose, f"conv_id {kind}, illegal bigint, cost bigint, audit string, steps array<struct<"
                "part:int,number:bigint,place:bigint,enter:string,audit:string>>"), "repairs")


def _applied(slices: DataFrame, chosen: DataFrame) -> DataFrame:
    """The turns that the chosen edits leave or insert."""
    def edit(batches):
        for batch in batches:
            found = [{"conv_id": r["conv_id"], "place": r["place"] + i, "role": role, "text": text, "edit": letter}
                     for r in batch.to_pylist()
                     for i, (role, text, letter) in enumerate(repaired(r["turns"], r["enter"], r["audit"]))]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                batch.schema.field("conv_id"), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                ("edit", pa.string())]))

    kind = slices.schema["conv_id"].dataType.simpleString()
    steps = chosen.select(F.explode("steps").alias("step")).select("step.*")
    return slices.select("part", "number", "conv_id", "turns").join(steps, ["part", "number"]).select(
        "conv_id", "turns", "place", "enter", "audit").mapInArrow(
        edit, f"conv_id {kind}, place bigint, role string, text string, edit string")


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, repaired): what was wrong with each conversation, and its turns after repair.

    A turn's first fault counts: blank, duplicate (its role and text stand earlier) or truncated
    (no ``.``, ``!`` or ``?`` at its end). Blank and duplicate turns go. The report has conv_id,
    gaps (numbers missing between turns), blank, duplicate, truncated, illegal (neighbours whose
    roles may not follow each other), cost and audit: the cheapest edits in order, K to keep a
    turn, R to change its role, D to delete it and I to insert an empty one. Repaired turns
    have conv_id, place (from 0), role, text and edit.

    Turns are ordered by number, null first, then by role and text. Null roles and texts are
    empty. Turns without a conversation are left out; no turns give no rows.
    """
    rows = stored(judged_turns(turns, conv_id, turn, role, text), "turns")
    spare = F.when(F.col("fault") == "blank", 0).otherwise(F.col("copies") - 1)

    def faulty(fault, n):
        return F.sum(F.when(F.col("fault") == fault, n).otherwise(0)).cast("long")

    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        faulty("blank", F.col("copies")).alias("blank"),
        (faulty("duplicate", 1) + F.sum(spare)).cast("long").alias("duplicate"),
        faulty("truncated", 1).alias("truncated"))
    slices = _slices(rows)
    chosen = _chosen(slices)
    return faults.join(chosen.drop("steps"), "conv_id"), _applied(slices, chosen)

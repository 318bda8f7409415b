"""A z-fast trie of conversations: what they share from their first turn on.

Conversations that begin alike share a path from the root. A stored node covers a stretch
of that path without branches or ends: depths ``top`` + 1 to ``bottom``, each with the key
of all turns up to it. Nodes are found by their handle, the key at the depth of their stretch
that is divisible by the largest power of two. A binary search over such depths
finds where a conversation leaves the trie, with a join per step and as many steps as
its length has binary digits.

Conversations enter in batches: at every place where some leave the trie, one of those that
go on alike, drawn at random, adds its remaining turns as a node. Members of a batch can't
meet. The others search on from that place for the next batch, and as each draw halves
what is left of a branch in expectation, few batches are needed even for long chains.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import named, stored
from seisflow.llm.mixing import WORD

ROOT = "root"
NODE = ["handle", "above", "top", "bottom", "edge"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id",
                       turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, keys, words): a key for every number of first turns, from none to all, and
    the number of words in each turn's text (0 for none)."""
    role, text = (F.coalesce(named(c), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256)
    listed = (turns.where(named(conv_id).isNotNull())
              .select(named(conv_id).alias("conv_id"), F.struct(
                  named(turn).alias("turn"), digest.alias("digest"),
                  F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("turn"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        listed = conversations.select(named(conv_id).alias("conv_id")).distinct().join(listed, "conv_id", "left")

    def chain(batches):
        for batch in batches:
            keys = []
            for digests in batch.column("digests").to_pylist():
                own = [ROOT]
                for d in digests or ():
                    own.append(blake2b((own[-1] + d).encode(), digest_size=16).hexdigest())
                keys.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(keys, pa.list_(pa.string())), batch.column("words")],
                ["conv_id", "keys", "words"])

    kind = listed.schema["conv_id"].dataType.simpleString()
    return listed.select("conv_id", F.col("turns.digest").alias("digests"), F.concat(
        F.array(F.lit(0).cast("long")), F.coalesce("turns.words", F.array().cast("array<bigint>"))).alias("words")
    ).mapInArrow(chain, f"conv_id {kind}, keys array<string>, words array<bigint>")


def fattest(low: Column, high: Column) -> Column:
    """Of the depths over ``low`` up to ``high``, the one divisible by the largest power of two."""
    return F.call_function("shiftleft", F.call_function("shiftright", high, _digits(low, high)), _digits(low, high))


def _digits(low: Column, high: Column) -> Column:
    return F.length(F.bin(low.bitwiseXOR(high))) - 1


def _node(above: Column, top: Column, bottom: Column, edge: Column) -> list[Column]:
    return [F.get(edge, fattest(top, bottom) - top - 1).alias("handle"), above.alias("above"), top.alias("top"),
            bottom.alias("bottom"), edge.alias("edge")]


def find_exits(paths: DataFrame, trie: DataFrame, steps: int) -> DataFrame:
    """``paths`` with the node in which each leaves the trie (null: just below depth ``low``)
    and ``shared``, the number of its first turns that the trie holds.

    ``low`` is the bottom of a node on the path: where the search begins.
    """
    names = [c for c in paths.columns if c != "low"]
    at_end = F.element_at("keys", -1)
    found = trie.select(F.struct(*NODE).alias("node"))
    now = paths.select(*names, "low", F.col("depth").alias("high"), F.lit(None).cast(found.schema["node"].dataType).alias("exit"))
    for _ in range(steps):
        probe = F.when((F.col("low") < F.col("high")) & F.col("exit").isNull(), fattest(F.col("low"), F.col("high")))
        # Searches that are over look for a key that no node has, each for its own.
        now = now.withColumn("probe", probe).withColumn("wanted", F.coalesce(
            F.get("keys", F.col("probe")), F.concat(F.lit("over "), at_end)))
        now = now.join(found, F.col("wanted") == F.col("node.handle"), "left")
        whole = F.get("keys", F.col("node.bottom")) == F.element_at("node.edge", -1)
        inside = F.col("node").isNotNull() & F.coalesce(whole, F.lit(False))
        now = now.select(
            *names, F.when(inside, F.col("node.bottom")).otherwise(F.col("low")).alias("low"),
            F.when(F.col("probe").isNotNull() & F.col("node").isNull(), F.col("probe") - 1)
            .otherwise(F.col("high")).alias("high"),
            F.when(F.col("node").isNotNull() & ~inside, F.col("node")).otherwise(F.col("exit")).alias("exit"))
    below = trie.select(F.struct(*NODE).alias("child"))
    now = now.withColumn("wanted", F.coalesce(
        F.when(F.col("exit").isNull(), F.get("keys", F.col("low") + 1)), F.concat(F.lit("over "), at_end)))
    exit = F.coalesce("exit", "child")
    return (now.join(below, F.col("wanted") == F.get("child.edge", F.lit(0)), "left")
            .select(*names, "low", exit.alias("exit"))
            .select(*names, "exit", F.when(F.col("exit").isNull(), F.col("low")).otherwise(
                F.col("exit.top") + F.size(F.array_intersect("exit.edge", "keys"))).alias("shared")))


def _split(trie: DataFrame, exits: DataFrame) -> DataFrame:
    """Divide nodes where conversations leave or end inside them."""
    cuts = (exits.where((F.col("shared") > F.col("exit.top")) & (F.col("shared") < F.col("exit.bottom")))
            .groupBy(F.col("exit.handle").alias("handle")).agg(F.collect_set("shared").alias("cuts")))
    bounds = F.concat(F.array("top"), F.coalesce(F.sort_array("cuts"), F.array().cast("array<int>")))
    ends = F.concat(F.slice("bounds", F.lit(2), F.size("bounds")), F.array("bottom"))
    piece = F.slice("edge", F.col("part.low") - F.col("top") + 1, F.col("part.high") - F.col("part.low"))
    above = F.when(F.col("part.low") == F.col("top"), F.col("above")).otherwise(
        F.get("edge", F.col("part.low") - F.col("top") - 1))
    return (trie.join(cuts, "handle", "left").withColumn("bounds", bounds)
            .withColumn("part", F.explode(F.arrays_zip(F.col("bounds").alias("low"), ends.alias("high"))))
            .select(above.alias("above"), F.col("part.low").alias("top"), F.col("part.high").alias("bottom"),
                    piece.alias("edge"))
            .select(*_node(F.col("above"), F.col("top"), F.col("bottom"), F.col("edge"))))


def insert(trie: DataFrame | None, paths: DataFrame) -> DataFrame:
    """The trie with all ``paths`` (keys) in it; None is an empty trie."""
    left = stored(paths.groupBy(F.element_at("keys", -1).alias("whole")).agg(F.first("keys").alias("keys"))
                  .select("keys", (F.size("keys") - 1).alias("depth"), F.lit(0).alias("low")), "paths")
    longest = left.agg(F.max("depth")).first()[0] or 0
    if trie is None:
        trie = paths.sparkSession.createDataFrame([], "handle string, above string, top int, bottom int, edge array<string>")
    turn = 0
    while not left.isEmpty():
        turn += 1
        exits = stored(find_exits(left, trie, longest.bit_length()), "exits")
        going = exits.where("shared < depth").withColumn("next", F.get("keys", F.col("shared") + 1))
        draw = F.xxhash64(F.lit(turn), F.element_at("keys", -1))
        chosen = going.groupBy("next").agg(F.min(F.struct(draw.alias("draw"), F.struct("keys", "shared", "depth").alias("path")))
                                           .alias("first")).select("first.path.*")
        added = chosen.select(*_node(F.get("keys", F.col("shared")), F.col("shared"), F.col("depth"),
                                     F.slice("keys", F.col("shared") + 2, F.col("depth") - F.col("shared"))))
        trie = stored(_split(trie, exits).union(added), "trie")
        ends = added.select(F.element_at("edge", -1).alias("whole"))
        left = stored(going.withColumn("whole", F.element_at("keys", -1)).join(ends, "whole", "left_anti")
                      .select("keys", "depth", F.col("shared").alias("low")), "paths")
    return trie


def expand(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns that ``paths`` have, all of them in ``trie``.

    Returns key, conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (sequences below it, or itself, that no conversation continues) and
    saved_tokens: words that conversations repeat from others, in the turns from this one on.
    """
    root = trie.sparkSession.range(1).select(
        F.lit(ROOT).alias("handle"), F.lit(None).cast("string").alias("above"), F.lit(-1).alias("top"),
        F.lit(0).alias("bottom"), F.array(F.lit(ROOT)).alias("edge"))
    nodes = trie.select(*NODE).union(root).withColumn("last", F.element_at("edge", -1))
    alike = stored(paths.groupBy(F.element_at("keys", -1).alias("whole")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("keys").alias("keys"),
        F.first("words").alias("words")), "paths")
    # Every conversation passes the root, so rows are summed by key before they meet nodes.
    steps = alike.select(F.col("conv_id").alias("member"), "copies", F.posexplode("keys").alias("bottom", "last"))
    counts = steps.groupBy("last").agg(F.sum("copies").alias("n_convs"), F.min("member").alias("conv_id"))
    children = nodes.groupBy(F.col("above").alias("last")).agg(F.count("*").alias("n_children"))
    known = (nodes.join(counts, "last").join(children, "last", "left").na.fill(0, ["n_children"])
             .join(alike.select("conv_id", "words"), "conv_id")
             .withColumn("words", F.slice("words", F.col("top") + 2, F.col("bottom") - F.col("top"))))
    total = F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + w)
    known = stored(known.withColumn("saved", (F.col("n_convs") - 1) * total), "nodes")
    # A node's figures belong to its smallest member. Of another member's nodes, those below
    # count for it too, so running sums from each member's end on are all that is needed.
    own = known.select(F.col("conv_id").alias("member"), "bottom", "saved", (F.col("n_children") == 0).cast("int").alias("leaf"))
    upward = Window.partitionBy("member").orderBy(F.desc("bottom"))
    below = (steps.join(own, ["member", "bottom"], "left")
             .select("last", *[F.sum(F.coalesce(c, F.lit(0))).over(upward).alias(c) for c in ("saved", "leaf")])
             .groupBy("last").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("n_leaves")))
    parents = known.select(F.col("last").alias("above"), F.col("conv_id").alias("parent"))
    whole = known.join(below, "last").join(parents, "above", "left")
    deeper = F.aggregate(F.slice("words", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, w: a + w)
    return whole.select("*", F.posexplode("edge").alias("at", "key")).select(
        "key", "conv_id", (F.col("top") + 1 + F.col("at")).cast("long").alias("depth"),
        F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(F.col("key") == F.col("last"), F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves", (F.col("saved_below") - (F.col("n_convs") - 1) * deeper).alias("saved_tokens"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends): every distinct sequence of first turns, as ``expand`` returns it, and the
    key of each conversation's whole sequence as (conv_id, key).

    ``columns`` name the turns' conv_id, turn, role and text. Turns are ordered by turn, null
    first, those of one number by a digest. Null roles and texts are empty. Turns without a
    conversation are left out. ``conversations`` may list ids, so that those without turns
    count as members of the root. No conversations give no rows. The keys of one
    conversation's turns must fit in a row.
    """
    paths = stored(conversation_paths(turns, conversations, **columns), "conversations")
    return expand(insert(None, paths), paths), paths.select("conv_id", F.element_at("keys", -1).alias("key"))

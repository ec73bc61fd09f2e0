"""The tree of everything that conversations have in common from their start.

Each distinct beginning of a conversation is a node; its parent lacks the last
turn. A node is known by a running hash of its turns, so no task holds a
conversation, and its parent's hash follows from its own.

Totals over whole subtrees come from parallel tree contraction. Each round first
rakes: nodes without children are added to their parents and leave. Then it
compresses: where nodes with one child follow each other, every other one is taken
out, and its child keeps what it held. Half of each chain goes per round, so their
number grows with the logarithm of the longest conversation. At last the rounds are
undone, the latest first: a node that was taken out has its child's total and what
it held itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Optional

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.workspace import Workspace

#: Turn numbers, and ids of conversations, that share a chunk of 2^12.
CHUNK_BITS = 12
#: Tasks over which the children of one node are spread when they look up their parent.
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def placed_turns(conversations: DataFrame, *columns: Column) -> DataFrame:
    """Number the turns of each conversation from 0, in the order of ``turn`` with null first.

    Turns with the same number follow a hash of their role and text. The result has
    ``conv_id``, ``chunk``, ``place``, ``n_turns`` and the given columns. A long
    conversation is numbered in chunks, in several tasks.
    """
    keys = ["conv_id", "chunk"]
    tie = F.xxhash64("role", "text")
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.shiftright(F.col("turn").cast("long"), CHUNK_BITS), F.lit(-(1 << 62))).alias("chunk"),
        F.col("turn").cast("long").alias("turn"),
        tie.alias("tie"),
        *columns,
    )
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = turns.groupBy(*keys).agg(F.count("*").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("n_turns")
    )
    order = Window.partitionBy(*keys).orderBy(F.col("turn").asc_nulls_first(), "tie")
    numbered = turns.withColumn("place", F.row_number().over(order) - 1).join(chunks, keys)
    return numbered.withColumn("place", F.col("place") + F.col("before")).drop("turn", "tie", "before")


def _beginnings(space: Workspace, conversations: DataFrame) -> DataFrame:
    """For every turn the node that it ends, as ``key``, and the one before it, as ``up``."""
    said = conversations.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    content = [F.xxhash64("role", "text"), F.xxhash64("text", F.lit(1), "role"), F.regexp_count("text", F.lit(WORD)).cast("long")]
    turns = placed_turns(said, *[c.alias(n) for c, n in zip(content, ("a", "b", "words"))])
    # The place is part of each turn's hash, so the same turns in another order differ.
    turns = space.keep(turns.withColumns({x: F.xxhash64("place", x) for x in "ab"}))
    keys = ["conv_id", "chunk"]
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = turns.groupBy(*keys).agg(*[F.bit_xor(x).alias(f"all_{x}") for x in "ab"]).select(
        *keys, *[F.coalesce(F.bit_xor(f"all_{x}").over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"]
    )
    order = Window.partitionBy(*keys).orderBy("place")
    upto = {f"upto_{x}": F.bit_xor(x).over(order) for x in "ab"}
    running = turns.withColumns(upto).join(chunks, keys)
    ends = {x: F.col(f"before_{x}").bitwiseXOR(F.col(f"upto_{x}")) for x in "ab"}
    return running.select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        F.struct(*[ends[x].alias(x) for x in "ab"]).alias("key"),
        F.struct(*[ends[x].bitwiseXOR(F.col(x)).alias(x) for x in "ab"]).alias("up"),
        "words",
        (F.col("place") + 1 == F.col("n_turns")).alias("last"),
    )


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, joined by commas; rows come sorted, so one digest is open at a time."""
    key, digest = None, None
    for batch in batches:
        keys, found = [], []
        for k, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                digest.update(b"," + text.encode())
                continue
            if key is not None:
                keys.append(key)
                found.append(digest.hexdigest())
            key, digest = k, hashlib.sha256(text.encode())
        yield _digests(keys, found)
    if key is not None:
        yield _digests([key], [digest.hexdigest()])


def _digests(keys: list, found: list) -> pa.RecordBatch:
    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(keys, key), pa.array(found, pa.string())], ["key", "ends_sha256"])


def _ends(members: DataFrame) -> DataFrame:
    """A digest of the ids of all conversations that end at each node, in blocks of bounded size."""
    blocks = members.groupBy("key", F.shiftright("conv_id", CHUNK_BITS).alias("block")).agg(F.array_sort(F.collect_set("conv_id")).alias("ids"))
    texts = blocks.select("key", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ordered = texts.repartition("key").sortWithinPartitions("key", "block")
    return ordered.mapInArrow(_joined_digests, "key struct<a:long,b:long>, ends_sha256 string")


def _goes(depth: Column, above: Column, below: Column, turn: int) -> Column:
    """Whether a node leaves its chain: never together with a neighbour, and every other one in an unbroken chain."""
    halvings = lambda d: F.bit_count(d.bitwiseAND(-d) - 1)
    rank = lambda d: F.struct(halvings(d), F.xxhash64(d, F.lit(turn)), d)
    return (rank(depth) < rank(above)) & (rank(depth) < rank(below))


def subtree_totals(space: Workspace, nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Sum each of ``measures`` over the whole subtree of every node.

    ``nodes`` needs ``key``, ``up`` (the parent's key, null at a root), ``depth``
    (more than the parent's), ``n_children`` and the measures, as long.
    """
    over = [f"over_{m}" for m in measures]
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    above = F.when(F.col("up").isNotNull(), F.col("depth") - 1)
    live = nodes.select("key", "up", "depth", above.alias("up_depth"), "n_children", *measures, *[F.lit(0).cast("long").alias(o) for o in over])
    rounds = []
    while not live.isEmpty():
        # Rake.
        leaves = live.where("n_children = 0")
        added = [F.sum(F.col(m) + F.col(o)).alias(f"raked_{m}") for m, o in zip(measures, over)]
        raked = leaves.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_raked"), *added)
        live = live.where("n_children > 0").join(raked, "key", "left")
        left = (F.col("n_children") - F.coalesce("n_raked", F.lit(0))).alias("n_children")
        live = space.keep(live.select("key", "up", "depth", "up_depth", left, *[plus(m, f"raked_{m}").alias(m) for m in measures], *over))
        # Compress.
        child = F.struct("key", "depth", *over)
        only = live.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n"), F.max(child).alias("child"))
        chains = live.where("n_children = 1 and up is not null").join(only.where("n = 1"), "key")
        held = {m: F.col(m) + F.col(f"child.{o}") for m, o in zip(measures, over)}
        out = chains.where(_goes(F.col("depth"), F.col("up_depth"), F.col("child.depth"), len(rounds)))
        passed = [(held[m] + F.col(o)).alias(f"new_{o}") for m, o in zip(measures, over)]
        out = space.keep(
            out.select("key", F.col("child.key").alias("child"), F.col("up").alias("new_up"), F.col("up_depth").alias("new_depth"), *passed, *[held[m].alias(m) for m in measures])
        )
        rounds.append((leaves.select("key", *measures), out.select("key", "child", *measures)))
        if not out.isEmpty():
            moved = out.select(F.col("child").alias("key"), "new_up", "new_depth", *[f"new_{o}" for o in over])
            stay = live.join(out.select("key"), "key", "left_anti").join(moved, "key", "left")
            first = lambda new, old: F.coalesce(new, old).alias(old)
            live = space.keep(
                stay.select("key", first("new_up", "up"), "depth", first("new_depth", "up_depth"), "n_children", *measures, *[first(f"new_{o}", o) for o in over])
            )
    totals = None
    for leaves, out in reversed(rounds):
        if totals is None:
            totals = leaves
            continue
        below = totals.select(F.col("key").alias("child"), *[F.col(m).alias(f"below_{m}") for m in measures])
        again = out.join(below, "child").select("key", *[(F.col(m) + F.col(f"below_{m}")).alias(m) for m in measures])
        totals = totals.union(leaves).union(space.keep(again))
    return nodes.select("key", *measures).limit(0) if totals is None else totals


def prefix_trie(spark: SparkSession, conversations: DataFrame, members: Optional[DataFrame] = None) -> DataFrame:
    """The tree of common beginnings of conversations.

    ``conversations`` has a row per turn: ``conv_id`` and ``turn`` (long), ``role``
    and ``text``; other columns are ignored. ``members`` may list further ``conv_id``,
    of conversations without turns. A null role or text is empty, turns with the same
    number follow a hash of their content, a repeated row is a turn of its own, and
    rows without a ``conv_id`` belong to no conversation.

    Returns a row per node, the one without turns included, if there is any
    conversation: ``conv_id`` (the least that begins so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in its subtree), ``saved_tokens`` (words that a cache of
    common beginnings saves in its subtree: those of a node's last turn, for all but
    one of its conversations) and ``ends_sha256`` (of the ids, ascending and joined
    by commas, of the conversations that end there).
    """
    space = Workspace(spark, "trie")
    turns = space.keep(_beginnings(space, conversations))
    ids = turns.where("last").select("conv_id")
    if members is not None:
        ids = ids.union(members.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = space.keep(ids.distinct())
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

    grouped = turns.groupBy("key").agg(
        F.first("up").alias("up"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(top.alias("key"), F.lit(None).cast("struct<a:long,b:long>").alias("up"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).alias("words"))
    nodes = space.keep(grouped.unionByName(root))
    children = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    nodes = space.keep(nodes.select("*", saved, (F.col("n_children") == 0).cast("long").alias("n_leaves")))
    totals = subtree_totals(space, nodes, ["n_leaves", "saved_tokens"])

    without = ids.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(top.alias("key"), "conv_id")
    ends = _ends(turns.where("last").select("key", "conv_id").union(without))

    # A node may have any number of children, so they ask for their parent in several groups.
    salted = nodes.drop("n_leaves", "saved_tokens", "words").withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)))
    parents = nodes.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    asked = salted.where("up is not null").select("up", "salt").distinct().join(parents, "up")
    found = salted.join(asked, ["up", "salt"], "left").join(totals, "key").join(ends, "key", "left")
    counts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*[F.col(c).cast("long").alias(c) for c in counts], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

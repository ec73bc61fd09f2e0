"""The tree of common beginnings against one built turn by turn in plain Python."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import trie
from ledgerlake.llm.trie import prefix_trie, subtree_totals
from ledgerlake.llm.workspace import Workspace

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(conversations):
    """``conversations`` maps an id to its turns (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        todo = [node]
        while todo:
            x = todo.pop()
            leaves += x not in children
            todo += children.get(x, [])
            if x != node:
                saved += (len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1]))
        return leaves, saved

    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(conversations):
    return [(c, i * 3, role, text, 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_equals_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK_BITS", 3)  # several chunks in each conversation
    rng = random.Random(5)
    said = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a b", "a  b c", "", "x\ny z"]))
    conversations = {c: [said() for _ in range(rng.randint(0, 9))] for c in range(-20, 60)}
    conversations |= {c: conversations[c - 60][:4] + [said()] for c in range(60, 90)}
    conversations |= {c: conversations[5] for c in range(100, 140)}
    conversations[200] = [("user", str(i // 2)) for i in range(45)]
    conversations[201] = conversations[200][:30] + [("user", "other")]
    docs = spark.createDataFrame(rows_of(conversations), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(spark, docs, everyone)) == plain(conversations)


def test_odd_rows(spark):
    rows = [
        (1, 2, "user", "later", 0), (1, None, None, None, 0), (1, 0, "user", "hi", 0),
        (2, 0, "", "", 0), (2, 5, "user", "hi", 0), (None, 0, "user", "nobody's", 0),
        (3, 1, "user", "twice", 0), (3, 1, "user", "twice", 0),
    ]
    want = {
        1: [("", ""), ("user", "hi"), ("user", "later")],
        2: [("", ""), ("user", "hi")],
        3: [("user", "twice"), ("user", "twice")],
    }
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(spark, docs)) == plain(want)
    assert found(prefix_trie(spark, docs.limit(0))) == []
    alone = prefix_trie(spark, docs.limit(0), spark.createDataFrame([(4,), (4,), (None,)], "conv_id long"))
    assert found(alone) == plain({4: []})


def test_order_of_turns_matters(spark):
    turns = {1: [("u", "a"), ("u", "b")], 2: [("u", "b"), ("u", "a")]}
    assert found(prefix_trie(spark, spark.createDataFrame(rows_of(turns), SCHEMA))) == plain(turns)


def test_rounds_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    space = Workspace(spark, "chain")
    kept = []
    keep = space.keep
    monkeypatch.setattr(space, "keep", lambda df: kept.append(1) or keep(df))
    key = lambda c: F.when(c >= 0, F.struct(c.alias("a"), c.alias("b")))
    nodes = spark.range(300).select(
        key(F.col("id")).alias("key"), key(F.col("id") - 1).alias("up"), F.col("id").alias("depth"),
        (F.col("id") < 299).cast("long").alias("n_children"), F.col("id").alias("size"),
    )
    totals = {r.key.a: r["size"] for r in subtree_totals(space, nodes, ["size"]).collect()}
    assert totals == {i: sum(range(i, 300)) for i in range(300)}
    assert len(kept) <= 4 * 10

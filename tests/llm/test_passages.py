"""Removal of repeated passages against a plain count of all word sequences."""

import random
import re

from ledgerlake.llm.passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, length):
    """The same result by listing every sequence of every document."""
    first = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k: k + length])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - length + 1):
            if i is not None and first[tuple(w[k: k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def corpus(seed):
    """Made-up texts that share passages, with odd rows among them."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "ça", "d.", "日本", " ", "f\x1c", "g"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 30))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(8)]
        rows.append((i * 3 - 20, rng.choice([" ", "\n\t ", "\x0b"]).join(parts)))
    return rows + [(500, None), (501, ""), (502, " \n "), (503, rows[0][1]), (503, rows[1][1]), (None, rows[2][1])]


def test_equals_plain_count(spark):
    for seed, length in ((1, 13), (2, 5), (3, 3)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
        got = remove_repeated_passages(spark, docs, length).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == plain(rows, length)
        for r in got:
            assert all(f.length >= length and f.source < r.doc_id for f in r.factors)


def test_empty_table(spark):
    assert remove_repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0

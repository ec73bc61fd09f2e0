"""Ranked documents against scores of every document computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import search
from ledgerlake.llm.search import rank_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(documents, items, top):
    counted = [(i, Counter(words(t))) for i, t in documents]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            s = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
                for w in words(text) if w in c
            )
            if s:
                scores.append((-s, math.inf if i is None else i))
        out += [(item, r + 1, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=repr)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


DOCS, ITEMS = "doc_id long, text string, n int, words int", "item_id long, text string, rank int"


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts about a few subjects, with common and rare words."""
    rng = random.Random(8)
    subjects = [[f"s{s}w{i}" for i in range(40)] for s in range(12)]
    rare = [f"Rare{i}" for i in range(400)]

    def text(n):
        own = rng.choice(subjects)
        return " ".join(rng.choices(["the", "OF", "é", "und"], k=n) + rng.choices(own, k=n) + rng.choices(rare, k=n // 8))

    documents = [(i, text(rng.randint(1, 60))) for i in range(1500)]
    documents += [(2000 + i, documents[7][1]) for i in range(40)] + [(3000, None), (3001, ""), (3002, "?! ."), (None, documents[7][1]), (5, "the the")]
    return documents, [(i, text(rng.randint(1, 20))) for i in range(30)] + [(90, documents[7][1]), (90, "the"), (None, "the é"), (91, None), (92, "nowhere")]


@pytest.mark.parametrize("group, shard, block", [(4, 4096, 512), (32, 300, 12)])
def test_equals_plain_scores(spark, corpus, monkeypatch, group, shard, block):
    monkeypatch.setattr(search, "BLOCK_TEXTS", block)
    monkeypatch.setattr(search, "GROUP", group)
    monkeypatch.setattr(search, "SHARD", shard)
    documents, items = corpus
    docs = spark.createDataFrame([(*d, 1, 2) for d in documents], DOCS)
    asked = spark.createDataFrame([(*i, 3) for i in items], ITEMS)
    assert found(rank_documents(spark, docs, asked)) == plain(documents, items, 20)


def test_groups_are_passed_over(corpus):
    """With the summaries most documents need no score of their own."""
    documents, _ = corpus
    searches = search._searches([documents[7][1]])
    import numpy as np
    import pyarrow as pa

    texts = pa.RecordBatch.from_arrays([pa.array([d[0] for d in documents], pa.int64()), pa.array([d[1] for d in documents])], ["doc_id", "text"])
    profile = next(search._profiles(searches.words)(iter([texts])))
    ends = profile.column("words").offsets.to_numpy().astype(np.int64)
    weights = np.where(np.bincount(profile.column("words").flatten(), minlength=len(searches.words)) > 300, 10.0, 5000.0)
    shard = search.Shard(np.arange(len(ends) - 1), ends, profile.column("words").flatten().to_numpy(), profile.column("uses").flatten().to_numpy(), weights)
    scored = []
    best = search.Best(1, 20)
    add = best.add
    best.add = lambda text, scores, ids: scored.append(len(ids)) or add(text, scores, ids)
    shard.search(searches, weights, best)
    assert len(best.ids[0]) == 20 and sum(scored) < len(documents) / 2


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(1, "a b", 0, 0)], DOCS)
    asked = spark.createDataFrame([(1, "b", 0)], ITEMS)
    assert found(rank_documents(spark, docs.limit(0), asked)) == []
    assert found(rank_documents(spark, docs, asked.limit(0))) == []
    assert found(rank_documents(spark, docs, asked)) == plain([(1, "a b")], [(1, "b")], 20)

"""Benchmark passages against a search for every window in every document."""

import random
import re

from ledgerlake.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(rows, items):
    out = []
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for name, item in items:
            w = split(item)
            size = min(13, len(w))
            windows = {tuple(w[k: k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(words) - size + 1) if w else ():
                if tuple(words[k: k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {str(name)} - {"None"}
        out.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def corpus(seed):
    """Made-up items and texts; some texts quote an item whole, in part, or with a change."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "B", "çà", "9", "dd", "日本"])
    items = [(i, rng.choice([" ", ", "]).join(word() for _ in range(n))) for i, n in enumerate([2, 3, 5, 12, 13, 14, 40, 40])]
    items += [(None, items[6][1]), (10, None), (11, "?!"), (6, items[7][1]), (2, items[2][1])]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 4)):
            quoted = (rng.choice(items)[1] or "").split(" ")
            start = rng.randint(0, len(quoted) // 2)
            parts += quoted[start:] if rng.random() < 0.6 else [word() for _ in range(9)]
        rows.append((i, " ".join(parts)))
    return rows + [(90, None), (90, ""), (None, items[6][1])], items


def check(spark, seed):
    rows, items = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, items string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, size int")
    got = contamination.judged(contamination.find_benchmark_passages(spark, docs, bench)).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got]
    assert sorted(got, key=str) == sorted(plain(rows, items), key=str)


def test_equals_plain_search(spark):
    check(spark, 1)


def test_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", 60)
    check(spark, 2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    find = contamination.find_benchmark_passages
    assert find(spark, docs, bench.limit(0)).select("n_words", "items").collect() == [(2, [])]
    assert find(spark, docs.limit(0), bench).count() == 0

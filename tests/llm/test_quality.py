"""Base measures against a plain count, and the filter on made-up clean and abusive texts."""

import random
import re
from collections import Counter

from ledgerlake.llm.quality import filter_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if grams[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def texts():
    rng = random.Random(4)
    parts = ["a", "b", "ça", "\U0001f600", "#x", "<b>", " ", "d\x1c", "\n", "\n\n", "\t", "\r\n"]
    rows = ["", None, " \n ", "a", "a a", "a a a", "a a a a", "\na b\na b\na b \n", "x y z " * 400]
    return rows + [" ".join(rng.choice(parts[: rng.choice([3, 12])]) for _ in range(rng.randint(0, 120))) for _ in range(120)]


def test_base_measures(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(rows)], "doc_id long, text string, n_words int")
    got = filter_documents(spark, docs, docs.limit(0)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got}
    assert found == {i: plain(t) for i, t in enumerate(rows)}
    assert not any(r.kept and r.base_failed for r in got)


def test_drops_what_trusted_documents_avoid(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=150)
        if i % 6 == 0:
            words[::40] = ["badword"] * 4
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 6 != 0 and doc_id % 5 < 2").union(spark.createDataFrame([(None, "")], docs.schema))
    kept = {r.doc_id: r.kept for r in filter_documents(spark, docs, trusted).collect()}
    assert all(kept[i] == (i % 6 != 0) for i in kept)


def test_rare_words_in_a_large_vocabulary(spark):
    """A made-up word that few documents have is seen among half a million others."""
    rng = random.Random(3)
    rows = []
    for i in range(2000):
        words = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(250)]
        rows.append((i, " ".join(words + ["badword"] * (i % 70 == 0))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in filter_documents(spark, docs, docs.where("doc_id % 70 != 0 and doc_id % 2 = 0")).collect()}
    assert all(kept[i] == (i % 70 != 0) for i in kept)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert filter_documents(spark, docs, docs).count() == 3
    assert filter_documents(spark, docs.limit(0), docs).count() == 0

"""Suffix order against plain sorting, and removal against a plain list of all byte strings."""

import random

import numpy as np

from ledgerlake.llm import suffixes
from ledgerlake.llm.suffixes import remove_repeated_bytes, suffix_array


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(200):
        text = bytes(rng.choice(b"\x00ab\xff"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 60)))
        for share in (1, 0.5, 0.1):
            wanted = np.array([rng.random() < share for _ in text])
            order = suffix_array(np.frombuffer(text, np.uint8), 70, wanted)
            assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
            got = [text[i: i + 70].ljust(70, b"\0") for i in order]
            assert got == sorted(got)


def plain(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, b in texts:
        for k in range(len(b) - length + 1):
            key = b[k: k + length]
            first[key] = min((i, k), first.get(key, (i, k)))
    out = []
    for i, b in texts:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for k in range(len(b) - length + 1):
            if first[b[k: k + length]] < (i, k):
                gone[k: k + length] = True
        runs = int((np.diff(np.r_[0, gone]) > 0).sum())
        out.append((i, len(b), int(gone.sum()), runs, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


def test_equals_plain_search(spark):
    for seed, length in ((1, 100), (2, 30), (3, 8)):
        rng = random.Random(seed)
        letters = lambda n: "".join(rng.choice("abé") for _ in range(n))
        passages = [letters(rng.randint(length // 2, 3 * length)) for _ in range(6)] + ["a" * 3 * length, "ab" * 2 * length]
        rows = [(i, "".join(rng.choice([rng.choice(passages), letters(20)]) for _ in range(rng.randint(0, 6)))) for i in range(-9, 40)]
        rows += [(90, None), (91, ""), (92, rows[20][1]), (93, rows[20][1])]
        docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
        got = remove_repeated_bytes(spark, docs, length).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(rows, length)


def test_repeats_within_one_document(spark):
    """Lines as long as the strings around one anchor, and one byte to either side."""
    rng = random.Random(6)
    rows = [("".join(rng.choices("abcdefgh", k=size - 1)) + "\n") * 5 for size in (80, 81, 82)]
    for row in enumerate(rows):
        docs = spark.createDataFrame([row], "doc_id long, text string")
        got = remove_repeated_bytes(spark, docs).collect()
        assert [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain([row], 100)


def test_passage_in_many_contexts(spark, monkeypatch):
    """No anchor brings more than a block of text to one task, and the result is that of a plain search."""
    limit, sort = 4096, suffixes._sorted_block

    def watched(length):
        run = sort(length)

        def checked(block):
            sizes = {}
            for key, text in zip(block["key"].to_pylist(), block["text"].to_pylist()):
                sizes[key] = sizes.get(key, 0) + len(text)
            assert max(sizes.values()) <= limit
            return run(block)

        return checked

    monkeypatch.setattr(suffixes, "BLOCK_BYTES", limit)
    monkeypatch.setattr(suffixes, "_sorted_block", watched)
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefé", k=n))
    passage, line = letters(150), letters(80) + "\n"
    rows = [(i, letters(90) + passage + letters(90)) for i in range(120)] + [(200, line * 90), (201, line * 2), (202, "x" + line * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_bytes(spark, docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(rows, 100)


def test_odd_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "short"), (4, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_bytes(spark, docs).collect()}
    assert got == {(None, 0), (3, 0), (4, 150)}
    assert remove_repeated_bytes(spark, docs.limit(0)).count() == 0

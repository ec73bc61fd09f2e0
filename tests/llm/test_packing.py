"""Packing: exact ids, whole documents, gapless sequences and little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.packing import nonnegative_least_squares, pack_documents, plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts with odd characters, marks that combine, and the tokenizer's own marker as plain text."""
    rng = random.Random(5)
    parts = ["the", "THE", "it's", "don't", "été", "́x", "<|endoftext|>", "a<|endoftext|>b", "12345", " x", "ΣΑΣ", "\U0001f600!", "x.", "İ"]
    rows = ["", None, " \n", "a"]
    rows += [rng.choice([" ", "\n", " \t"]).join(rng.choice(parts) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    return rows + [" ".join(rng.choice(parts) for _ in range(5000))]


def test_ids_of_slices():
    """Word by word, with a small memory, as when whole texts are tokenized."""
    import pyarrow as pa

    from ledgerlake.llm import packing, spans

    rng = random.Random(9)
    tokenizer = Tokenizer.from_file(PATH)
    parts = ["é.", "×.", "÷,", "€.", "a'S", "a's!", "A.\u0301b", "x=\u0338", "Ü-Ü", "9,9", "ñ", "A\x7f.", "q\x1c.", "ﬁ.", "中.", "Don'T"]
    encoder = packing.WordIds(PATH, 1)
    assert encoder.splits
    packing.REMEMBERED, before = 5, packing.REMEMBERED
    for _ in range(40):
        rows = ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randint(0, 9))) for _ in range(20)]
        for part in spans.slices(pa.array(rows)):
            ids, bounds = encoder.encode(part)
            for i, row in enumerate(rows):
                assert ids[bounds[i]: bounds[i + 1]].tolist() == tokenizer.encode(row, add_special_tokens=False).ids + [1], repr(row)
    packing.REMEMBERED = before


def test_capitals_with_marks():
    """Capitals that have no composed form, though their small letters do."""
    import pyarrow as pa

    from ledgerlake.llm import packing, spans

    tokenizer = Tokenizer.from_file(PATH)
    rows = ["ÀÖØÞ àöøþ ßÿ×÷ CIÓN, Ñu", "Ó\u0301 ó\u0301", "naïve ªb µ Ýž", "H\u0331a", "J\u030c", "xW\u030a.", "The T\u0308, AND", "It's (H\u0331A)-B", "\u0331H", "ÉT\u0308É"]
    (part,) = spans.slices(pa.array(rows))
    ids, bounds = packing.WordIds(PATH, 1).encode(part)
    for i, row in enumerate(rows):
        assert ids[bounds[i]: bounds[i + 1]].tolist() == tokenizer.encode(row, add_special_tokens=False).ids + [1], repr(row)


def test_round_trip(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(rows)], "doc_id long, text string, start int")
    tokenizer = Tokenizer.from_file(PATH)
    got = pack_documents(spark, docs.repartition(4), PATH, window=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(rows):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(documents[i], key=lambda p: p[0])
        assert [int(x) for p in pieces for x in p[1]] == want
        assert [p[0] for p in pieces] == [sum(len(q[1]) for q in pieces[:k]) for k in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(want)}
    for members in sequences.values():
        members.sort()
        assert [m[0] for m in members] == [sum(x[1] for x in members[:k]) for k in range(len(members))]
        assert sum(m[1] for m in members) <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(r.length for r in got)
    assert len(sequences) <= total / 256 * 1.03 + 2


def test_plan_uses_each_piece_once():
    rng = np.random.default_rng(3)
    for size, scale in ((2048, 900), (100, 30), (7, 3), (2048, 5)):
        lengths = np.minimum(1 + rng.exponential(scale, 20_000).astype(int), size)
        counts = np.bincount(lengths, minlength=size + 1)
        layout = plan(counts)
        placed = np.zeros(size + 1, dtype=int)
        for length, first, last, _, _, _ in layout.runs:
            assert first == placed[length]
            placed[length] = last + 1
        assert (placed == counts).all()
        assert layout.sequences <= lengths.sum() / size * 1.01 + 1
    assert plan(np.zeros(5, dtype=int)).runs == []


def test_least_squares():
    a = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0]])
    assert np.allclose(nonnegative_least_squares(a, a @ np.array([2.0, 0, 3])), [2, 0, 3], atol=1e-6)
    assert (nonnegative_least_squares(a, -np.ones(3)) == 0).all()


def test_empty_table(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0

"""Ids and decoded texts against those of the sentencepiece library itself."""

import os
import random

import pytest
import sentencepiece

from ledgerlake.llm import pieces
from ledgerlake.llm.pieces import decode_documents, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def random_texts(n):
    """Made-up texts of letters, runs, pieces, any characters and parts of words."""
    rng = random.Random(3)
    names = list(pieces.vocabulary(PATH).scores)
    kinds = [
        lambda: "".join(rng.choices("abe n▁ .\n1é", k=rng.randint(0, 40))),
        lambda: "".join(rng.choices([" ", "  ", "a", "aa", "=", "--", "0", "\U0001f600"], k=rng.randint(0, 60))),
        lambda: "".join(rng.choices(names, k=rng.randint(0, 8))),
        lambda: "".join(chr(rng.randint(0, 0x3000)) for _ in range(rng.randint(0, 12))),
        lambda: "".join(rng.choices(["th", "in", "er", "tion", "he", " ", "an", "s"], k=rng.randint(0, 30))),
    ]
    return [kinds[i % len(kinds)]() for i in range(n)]


def test_equals_the_library(library):
    known = pieces.vocabulary(PATH)
    for text in random_texts(5000):
        ids = library.encode(text)
        assert known.encode(text).tolist() == ids, text
        assert known.decode(ids) == library.decode(ids), text


def test_decodes_any_pieces(library):
    known, rng = pieces.vocabulary(PATH), random.Random(4)
    for _ in range(3000):
        ids = rng.choices(range(3, 400), k=6)
        assert known.decode(ids) == library.decode(ids), ids


def test_long_words(library):
    """A text that can't be cut into words takes time in proportion to its length."""
    for text in ("ab" * 100_000, "aaa" * 50_000, "=" * 100_001, " " * 100_003):
        assert pieces.vocabulary(PATH).encode(text).tolist() == library.encode(text)


def test_memory_starts_anew(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    for text in random_texts(500):
        assert pieces.vocabulary(PATH).encode(text).tolist() == library.encode(text)


def test_documents(spark, library):
    texts = [*random_texts(40), "", "x" * 70_000, "same", "same"]
    rows = [(i, t, 5, "own") for i, t in enumerate(texts)] + [(None, "same", 1, ""), (7, "again", 1, ""), (99, None, 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, words string")
    encoded = encode_documents(docs)
    want = sorted(((i, library.encode(t or "")) for i, t, *_ in rows), key=repr)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=repr) == want
    back = sorted(((r.doc_id, r.text) for r in decode_documents(encoded).collect()), key=repr)
    assert back == sorted(((i, (t or "").replace("▁", " ")) for i, t, *_ in rows), key=repr)
    assert sorted(((r.doc_id, r.text) for r in encode_documents(docs, decoded=True).collect()), key=repr) == back
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0
    without = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert [r.text for r in decode_documents(without).collect()] == [""]


def test_other_kinds_of_file_are_refused(tmp_path):
    path = tmp_path / "other.model"
    path.write_bytes(b"no vocabulary")
    with pytest.raises(Exception):
        pieces.vocabulary(str(path))

"""Language identification: phrase counts against a plain search, and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import languages


def test_phrases_equal_plain_search():
    samples = {"x": ["abcabd bca"], "y": ["bbb aac"]}
    model = languages.learn(samples)
    texts = ["abcabdz", "ccc  abc-bca", "b", "zz"]
    for text in texts:
        symbols = model.symbol_of[languages._code_points(text)]
        symbols = symbols[languages._without_repeated_blanks(symbols)].astype(int)
        got = languages._phrases(model, symbols, np.array([0, len(symbols)]))[:, 0]
        for i, name in enumerate(model.languages):
            reference = samples[name][0]
            rest, plain = " ".join(text.replace("-", " ").split()), 0
            while rest:
                n = max((k for k in range(len(rest) + 1) if rest[:k] in reference), default=0)
                rest, plain = rest[max(n, 1):], plain + 1
            # A strange symbol is a phrase of its own, or the empty start of the next one.
            assert plain <= got[i] <= plain + text.count("z") + 1


def test_held_out_accuracy(spark):
    got = languages.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = got.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "aa bb", "x"), (2, "cc dd", "y"), (3, None, "x"), (4, "12 .", None), (None, "cc", None), (4, "", "y")],
        "doc_id long, text string, lang string",
    )
    run = lambda d, h=F.lit(False): [(r.doc_id, r.lang_pred) for r in languages.identify_languages(spark, d, h).collect()]
    assert sorted(run(docs), key=str) == [(1, "x"), (2, "y"), (3, "und"), (4, "und"), (4, "und"), (None, "y")]
    assert {p for _, p in run(docs, F.lit(True))} == {"und"}
    assert run(docs.limit(0)) == []

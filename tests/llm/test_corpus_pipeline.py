"""Each stage on rows without ids, with repeated ids, and with column names of its own."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, redacted string, text_hash long, n_chars int"


def prose(seed, n=200):
    rng = random.Random(seed)
    words = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(500)]
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up side tables: one benchmark item, and the documents 0 to 59 labelled as good."""
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(777, 40))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def kept(spark, folder, stage, rows):
    docs = spark.createDataFrame([(i, t, "own", 3, len(t or "")) for i, t in rows], SCHEMA)
    out = dict(STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    assert dict(STAGES)[stage](spark, docs.limit(0), folder).count() == 0
    return sorted(((r.doc_id, r.text, r.redacted, r.text_hash, r.n_chars) for r in out.collect()), key=repr)


def rows_of(pairs):
    return sorted(((i, t, "own", 3, len(t)) for i, t in pairs), key=repr)


def test_quality_rules(spark, folder):
    good = [(i, prose(i)) for i in range(80)] + [(None, prose(90)), (5, prose(91))]
    assert kept(spark, folder, "quality rules", good + [(5, "too short"), (None, "too short"), (None, None)]) == rows_of(good)


def test_near_duplicates(spark, folder):
    text = prose(1)
    rows = [(7, text), (3, text), (3, prose(2)), (None, text), (None, prose(3)), (9, text + " end"), (4, prose(4)), (4, prose(4))]
    assert kept(spark, folder, "near duplicates", rows) == rows_of([(3, text), (3, prose(2)), (None, prose(3)), (4, prose(4)), (4, prose(4))])


def test_benchmark_passages(spark, folder):
    clean, quoting = prose(5), prose(6, 50) + " " + prose(777, 40)
    assert kept(spark, folder, "benchmark decontamination", [(1, clean), (1, quoting), (None, quoting), (None, clean)]) == rows_of([(1, clean), (None, clean)])


def test_personal_data(spark, folder):
    clean, mail = prose(5), prose(6) + " write to someone@example.org now"  # a made-up address
    got = kept(spark, folder, "personal data", [(1, clean), (1, mail), (None, mail), (2, "")])
    assert [r[1] for r in got if r[0] == 2] == [""] and (1, clean, "own", 3, len(clean)) in got
    changed = [r for r in got if "write to" in r[1]]
    assert len(changed) == 2 and all("someone@" not in t and n == len(t) for _, t, _, _, n in changed)


def test_stages_are_chained(spark, folder):
    docs = spark.createDataFrame([(i, prose(i), "", 0, 0) for i in range(70)] + [(99, "short", "", 0, 0)], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == set(range(70))

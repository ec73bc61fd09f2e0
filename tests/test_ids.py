"""Gap-free ids against a plain sort, across bucket boundaries."""

import random

from ledgerlake.operators.ids import BUCKET_BITS, sequential_ids


def test_ids_follow_major_then_minor(spark):
    rng = random.Random(7)
    span = 3 << BUCKET_BITS
    rows = [(major, minor) for major in (0, 1) for minor in rng.sample(range(-span, span), 400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "major int, minor bigint").repartition(5)
    got = {(r.major, r.minor): r.id for r in sequential_ids(df, "major", "minor").collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_ids_of_empty_frame(spark):
    df = spark.createDataFrame([], "major int, minor bigint")
    assert sequential_ids(df, "major", "minor").count() == 0

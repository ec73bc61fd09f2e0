"""Rows that were exported more than once."""

from ledgerlake.operators.analytics import repeated_rows


def test_groups_equal_rows_without_moving_their_texts(spark):
    rows = [(1, "a", "bc"), (2, "ab", "c"), (3, "a", "bc"), (4, None, "c"), (5, "", "c"), (6, None, "c"), (7, "A", "bc"), (8, "a", "bc")]
    found = repeated_rows(spark.createDataFrame(rows, "seq long, x string, y string"))
    assert sorted(map(tuple, found.collect())) == [(1, 3), (4, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan  # a join would move every row with all its texts

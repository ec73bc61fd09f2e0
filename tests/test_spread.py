"""A scan is spread over more partitions only where the session asks for it."""

from ledgerlake.operators.lines import INPUT_PARTITIONS, spread


def test_scan_is_left_alone(spark):
    narrow = spark.range(10).coalesce(1)
    assert spread(narrow) is narrow


def test_scan_is_spread_on_request(spark):
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        spread_out = spread(spark.range(1000).coalesce(1))
        assert spread_out.rdd.getNumPartitions() == 5
        assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    finally:
        spark.conf.unset(INPUT_PARTITIONS)

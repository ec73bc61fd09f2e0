"""Url rules on hand-worked addresses, and the reputation of hosts."""

from ledgerlake.llm.reputation import host_reputation, judge_pages

CASES = {
    "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net": ("net", "", None, "allow"),
    "http://example.com/de/1://2": ("example.com", "/de/1://2", "example.com/de/", "block"),
    "http://example.com/DE/1": ("example.com", "/DE/1", None, "allow"),
    "ftp://sub.org/fr/a\nb": ("sub.org", "/fr/a\nb", "org/fr/", "allow"),
    "a?b://h.org#/fr/": ("h.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, 0.0) for i, u in enumerate(CASES)], "page_id long, url string, bound double")
    none = spark.createDataFrame([], "host string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark, pages, none).collect()}
    assert got == dict(enumerate(CASES.values()))
    assert judge_pages(spark, pages.limit(0), none).count() == 0


def test_reputation_shrinks_small_hosts(spark):
    rows = [("a.good.com", i % 20 == 0) for i in range(400)] + [("b.bad.com", i % 10 != 0) for i in range(400)]
    rows += [("new.bad.com", False), ("new.good.com", True), (None, True), ("a.good.com", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    rate = {(r.level, r.name): r.rate for r in host_reputation(spark, outcomes).collect()}
    assert rate["host", "a.good.com"] < 0.1 < 0.8 < rate["host", "b.bad.com"]
    assert rate["host", "new.good.com"] < 0.9 and rate["host", "new.bad.com"] > 0.05
    urls = ["http://b.bad.com/1", "http://a.good.com/1", "http://other.bad.com/", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_pages(spark, pages, outcomes, ()).collect()}
    assert got == {0: "block", 1: "allow", 2: "block", 3: "allow"}

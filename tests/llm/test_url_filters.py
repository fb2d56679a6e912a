import pytest
from pyspark.sql import functions as F

from countertrends.llm.url_filters import judge_urls, template_shares
from rows import by_id

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "example.org": "block"}


@pytest.mark.parametrize("url, host, path, rule", [
    ("https://WWW.Example.ORG/es/1?x=/y#z", "www.example.org", "/es/1", "example.org/es/"),
    ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/"),
    ("http://example.org", "example.org", "", "example.org"),
    ("http://ÉA.com/de/a\nb", "Éa.com", "/de/a\nb", "com/de/"),
    ("http://com?/de/", "com", "", None),
    ("a://b://c/d", "b:", "//c/d", None),
    ("example.org/es/", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_host_path_and_longest_rule(spark, url, host, path, rule):
    row = judge_urls(spark.createDataFrame([(1, url, "x")], "page_id int, url string, host string"), RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (RULES[rule] if rule else "allow")


def test_templates_follow_the_labelled_addresses_of_their_branch(spark):
    # Made-up site: rules block most of its offers and allow its news.
    rows = [(i, f"http://shop.test/{kind}/{part}/item-{i}") for kind in ("offers", "news") for part in ("old", "new")
            for i in range(1000 * (kind == "news") + 100 * (part == "new"), 1000 * (kind == "news") + 100 * (part == "new") + 40)]
    rules = {"shop.test/offers/old": "block", "shop.test/news/old": "allow"}
    found = by_id(judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules), "page_id")
    assert {tuple(r.template) for r in found.values()} == {(k, p, "*") for k in ("offers", "news") for p in ("old", "new")}
    assert {r.template[0]: r.verdict for r in found.values() if r.rule is None} == {"offers": "block", "news": "allow"}


def test_similar_branches_share_their_evidence(spark):
    rows = [("h", ["a"], 10, 5), ("h", ["b"], 12, 7), ("h", ["c"], 40, 40), ("h", ["d"], 0, 0)]
    table = spark.createDataFrame(rows, "host string, template array<string>, labelled bigint, blocked bigint")
    found = {r.template[0]: r.share for r in template_shares(table, 0.5).collect()}
    # The host has 52 of 62 blocked. a and b differ from that, c too; d has no evidence of its own.
    host = (52 + 4 * 0.5) / 66
    expected = {"a": (5 + 4 * host) / 14, "b": (7 + 4 * host) / 16, "c": (40 + 4 * host) / 44, "d": host}
    assert found == pytest.approx(expected)
    near = {r.template[0]: r.share for r in template_shares(table.where("blocked < 40"), 0.5).collect()}
    assert len(set(near.values())) == 1


def test_repeated_missing_and_long_rows(spark):
    rows = [(1, None), (1, None), (None, "http://a.test/" + "x/" * 2000), (2, "http://a.test/" + "y" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id int, url string")
    assert judge_urls(pages, {}).count() == 4 and judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages, {}).where(F.col("verdict") != "allow").count() == 0

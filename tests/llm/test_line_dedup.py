import random
from collections import Counter

from pyspark.sql import functions as F

from countertrends.llm.line_dedup import drop_boilerplate, html_lines, page_host


def pages(spark):
    # Made up: "menu" is on all pages of site a, "news" on two of ten; site b has too few pages.
    rows = [(i, "a", f"menu\n\nstory {i}\n menu " + "\nnews" * (i < 2), 0) for i in range(10)]
    rows += [(20 + i, "b", "menu\nx", 0) for i in range(2)] + [(30, None, "menu", 0), (31, "a", None, 0), (32, "a", "menu", 0)]
    return spark.createDataFrame(rows, "page_id int, host string, text string, line_keys int")


def test_only_lines_over_the_share_go(spark):
    table = pages(spark)
    found = drop_boilerplate(table, "host", max_share=0.5, min_pages=3)
    assert found.columns == table.columns
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[0] == "\nstory 0\nnews" and texts[5] == "\nstory 5"
    assert texts[20] == "menu\nx" and texts[30] == "menu" and texts[31] is None and texts[32] == ""
    assert len(texts) == table.count()


def test_copies_of_a_page_count_once(spark):
    # Made up: 40 copies of one page beside 60 other pages, and a line that all of them have.
    rows = [(i, "a", "menu\n" + ("copied\ntext" if i < 40 else f"story {i}")) for i in range(100)]
    found = drop_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string"), "host")
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: "copied\ntext" if i < 40 else f"story {i}" for i in range(100)}


def test_small_hosts_are_cleaned(spark):
    # Made up: two different pages of a host share a menu; the pages of the other host are copies.
    rows = [(0, "a", "menu\nstory"), (1, "a", "menu\nnews"), (2, "b", "menu\nstory"), (3, "b", "menu\nstory")]
    found = drop_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string"), "host")
    assert {r.page_id: r.text for r in found.collect()} == {0: "story", 1: "news", 2: "menu\nstory", 3: "menu\nstory"}


def test_empty_table(spark):
    assert drop_boilerplate(pages(spark).limit(0), "host").collect() == []


def test_host_and_lines_of_a_page(spark):
    html = "<html><head><title>T</title><script>a<b</script></head><body><p>One <b>two</b></p>\n<ul><li>x</li><li>y</li></ul><!-- c --></body>"
    row = spark.createDataFrame([(html, "HTTPS://me@www.Example.org:80/a?b"), (None, "not an address")], "html string, url string").select(
        html_lines(F.col("html")).alias("lines"), page_host(F.col("url")).alias("host")).collect()
    assert tuple(row[0]) == ("T\nOne two\nx\ny", "example.org") and tuple(row[1]) == (None, None)


def test_matches_brute_force(spark):
    # Made-up pages of common and rare lines, some with blanks around them, on hosts of very different size.
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(60)]
    rows = []
    for i in range(400):
        own = rng.choices(lines, weights=[1 / (j + 1) for j in range(60)], k=rng.randint(0, 6))
        rows.append((i, rng.choice("aaaaaabbc"), "\n".join(rng.choice(["", " "]) + line for line in own)))
    distinct = {(host, frozenset(line.strip() for line in text.split("\n")) - {""}) for _, host, text in rows}
    pages = Counter(host for host, _ in distinct)
    with_line = Counter((host, line) for host, page in distinct for line in page)
    gone = {(host, line) for (host, line), n in with_line.items() if n >= 2 and n > 0.2 * pages[host]}
    expected = {i: "\n".join(line for line in text.split("\n") if (host, line.strip()) not in gone) for i, host, text in rows}
    found = drop_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string"), "host", max_share=0.2)
    assert gone and {r.page_id: r.text for r in found.collect()} == expected

"""Judging page addresses by rules and by a tree of path templates.

Rules decide first.  The addresses that they decide are also the labels from
which the others are judged:

1. A path segment stays as it is if enough of its host's pages have it at
   that place.  All others, like numbers and titles, become ``*``.
2. The templates of a host form a tree.  Branches whose share of blocked
   addresses doesn't differ significantly from their parent's are merged.
3. A branch's share is smoothed towards its parent's, and a host's towards
   the share among all labelled addresses.  Templates with a high one are
   blocked.

Everything is Spark SQL expressions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countertrends.operators.materialize import materialize

WILDCARD = "*"
FIXED_SHARE = 0.05   # of the pages of a host that have a segment at that place
SMOOTHING = 4.0      # labelled addresses that a parent's share counts as
SIMILAR = 3.84       # chi-squared with one degree of freedom, 5 %
BLOCKED_SHARE = 0.8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (as ``host/path``) that fits: its host or a subdomain, and a path that starts with its path."""
    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)

    by_length = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in by_length], F.lit(None).cast("string"))


def fixed_segments(urls: DataFrame) -> DataFrame:
    """``host`` and ``fixed``: for each place in its paths, the segments that two or more and ``FIXED_SHARE`` of the pages have."""
    seen = (urls.select("host", F.posexplode("segments").alias("place", "segment"))
            .groupBy("host", "place", "segment").agg(F.count(F.lit(1)).alias("pages")))
    seen = materialize(seen, "segments")
    places = seen.groupBy("host", "place").agg(F.sum("pages").alias("all"))
    common = seen.where("pages > 1").join(places, ["host", "place"]).where(F.col("pages") >= FIXED_SHARE * F.col("all"))
    at_place = common.groupBy("host", "place").agg(F.collect_list("segment").alias("fixed"))
    return at_place.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "fixed"))).alias("fixed"))


def path_template(segments: Column, fixed: Column) -> Column:
    """The segments, with each run of those that aren't fixed as one wildcard."""
    marked = F.transform(segments, lambda s, i: F.when(F.array_contains(F.try_element_at(fixed, i), s), s).otherwise(WILDCARD))
    return F.filter(marked, lambda s, i: (s != WILDCARD) | (i == 0) | (F.get(marked, i - 1) != WILDCARD))


def template_shares(templates: DataFrame, overall: float) -> DataFrame:
    """The smoothed share of blocked addresses (``share``) of each ``host`` and ``template``.

    ``templates`` has one row for each of them, with the numbers of its
    ``labelled`` and ``blocked`` addresses.
    """
    size = F.size("template")
    steps = templates.select("*", F.explode(F.sequence(F.lit(0), size)).alias("depth")).withColumn(
        "branch", F.slice("template", F.lit(1), F.col("depth")))
    branches = steps.groupBy("host", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    parent = F.when(F.size("branch") > 0, F.slice("branch", F.lit(1), F.size("branch") - 1))
    parents = branches.select("host", F.col("branch").alias("parent"), F.col("n").alias("parent_n"), F.col("bad").alias("parent_bad"))
    compared = branches.withColumn("parent", parent).join(parents, ["host", "parent"], "left")
    expected = F.col("parent_bad") / F.nullif("parent_n", F.lit(0))
    apart = F.pow(F.col("bad") - F.col("n") * expected, 2) > SIMILAR * F.col("n") * expected * (1 - expected)
    compared = materialize(compared.withColumn("alone", F.col("parent").isNull() | F.coalesce(apart, F.lit(False))), "branches")
    merged = compared.where("NOT alone").groupBy("host", "parent").agg(
        F.sum("n").alias("merged_n"), F.sum("bad").alias("merged_bad"))
    pooled = compared.join(merged, ["host", "parent"], "left").select(
        "host", "branch", F.when(F.col("alone"), F.col("n")).otherwise(F.col("merged_n")).alias("n"),
        F.when(F.col("alone"), F.col("bad")).otherwise(F.col("merged_bad")).alias("bad"))
    path = steps.select("host", "template", "branch", "depth").join(pooled, ["host", "branch"]).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "bad"))).alias("path"))
    share = F.aggregate("path", F.lit(overall), lambda above, b: (b["bad"] + SMOOTHING * above) / (b["n"] + SMOOTHING))
    return path.select("host", "template", share.alias("share"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``share``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest one
    that fits decides.  Without one, an address is blocked if the smoothed
    share of blocked addresses in its template reaches ``BLOCKED_SHARE``.
    Null addresses and those without ``://`` have an empty host and path.
    Ids are not looked at, so they may be null or repeated.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = (pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
            .select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    by_rule = F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(blocking), "block").otherwise("allow"))
    fixed = materialize(fixed_segments(urls), "fixed")
    placed = urls.join(fixed, "host", "left").select(
        "page_id", "host", "path", "rule", by_rule.alias("decided"), path_template(F.col("segments"), F.col("fixed")).alias("template"))
    templates = materialize(placed.groupBy("host", "template").agg(
        F.count("decided").alias("labelled"), F.count_if(F.col("decided") == "block").alias("blocked")), "templates")
    labelled, blocked = templates.agg(F.sum("labelled"), F.sum("blocked")).first()
    shares = materialize(template_shares(templates, blocked / labelled if labelled else 0.0), "shares")
    by_share = F.when(F.col("share") >= BLOCKED_SHARE, "block").otherwise("allow")
    return placed.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", by_share).alias("verdict"), "template", "share")

"""Filter page urls by fixed rules and by a tree of path templates.

Rules name a host and the beginning of a path; the longest that fits decides. For the other pages,
every host gets a tree of templates. A path segment that few of its neighbours share (an id, a
title) becomes a wildcard. So does a common one whose pages are labelled like those of
its sibling branches, which merges the branches. What is left are templates like ``/forum/*``; a
template is rejected if its labelled pages are poor, after smoothing towards its host and all hosts.

Each level of the tree is one aggregation over (host, template so far, segment), and hot hosts and
segments are split in joins. The tree grows until no template has both good and poor pages with a
further segment, since only such pages can be told apart; segments beyond that are wildcards.

Defined results: a null url, or one without ``://``, has an empty host and path, fits no rule and
is judged with all others like it. Repeated rows each get their verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percurso.frames import stored
from percurso.operators.joins import salted_join

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_PAGES = 20
DIFFERENT = 3.0
SMOOTHING = 10.0
MAX_POOR = 0.5


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; else null."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, start = text.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def own_branches(branch: DataFrame, parent: DataFrame) -> DataFrame:
    """Branches (``host``, ``template``, ``segment``) labelled unlike their siblings, which stay apart."""
    others, other_poor = F.col("all_labelled") - F.col("labelled"), F.col("all_poor") - F.coalesce("poor", F.lit(0))
    share = F.col("all_poor") / F.col("all_labelled")
    spread = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
    return (salted_join(branch.filter(F.col("n") >= MIN_PAGES), parent, ["host", "template"], spread=["segment"])
            .filter((F.col("labelled") > 0) & (others > 0))
            .filter(F.abs(F.col("poor") / F.col("labelled") - other_poor / others) > DIFFERENT * spread)
            .select("host", "template", "segment", F.lit(True).alias("own")))


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to ``pages`` (``page_id``, ``host``, ``path``, ``poor``: 1, 0, or null if unlabelled)."""
    placed = pages.withColumn("segments", F.split("path", "/")).withColumn("template", F.lit(""))
    level = 1
    while True:
        further = placed.filter(F.size("segments") > level).withColumn("segment", F.get("segments", F.lit(level)))
        branch = stored(further.groupBy("host", "template", "segment").agg(
            F.count(F.lit(1)).alias("n"), F.count("poor").alias("labelled"), F.sum("poor").alias("poor")), "branches")
        parent = branch.groupBy("host", "template").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("poor").alias("all_poor")).filter("0 < all_poor AND all_poor < all_labelled")
        if parent.isEmpty():
            break
        named = salted_join(further, own_branches(branch, parent), ["host", "template", "segment"], how="left", spread=["page_id"])
        grown = F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise(F.lit("*")))
        placed = stored(named.withColumn("template", grown).select(placed.columns).unionByName(
            placed.filter(F.size("segments") <= level)), "templates")
        level += 1
    deeper = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
    return placed.withColumn("template", F.concat("template", deeper)).drop("segments")


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Verdicts for ``pages`` (``page_id``, ``url``) by ``rules`` or else by the template tree.

    ``labelled`` has ``page_id`` and ``poor`` (0 or 1) of some pages, one row each. Returns page_id,
    host, path, rule (null if none fits), verdict (``allow`` or ``block``), and the template with the
    smoothed share of poor pages where the tree decided.
    """
    host, path = host_and_path("url")
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    split = split.withColumns({"rule": rule, "ruled": ruled})
    free = split.filter("rule IS NULL").join(labelled.select("page_id", "poor"), "page_id", "left")
    tree = path_templates(free)
    every = tree.agg(F.coalesce(F.avg("poor"), F.lit(0.0))).scalar()
    hosts = tree.groupBy("host").agg(((F.coalesce(F.sum("poor"), F.lit(0)) + SMOOTHING * every)
                                      / (F.count("poor") + SMOOTHING)).alias("host_share"))
    templates = (tree.groupBy("host", "template").agg(F.coalesce(F.sum("poor"), F.lit(0)).alias("n_poor"),
                                                      F.count("poor").alias("n"))
                 .join(hosts, "host").select("host", "template", (
                     (F.col("n_poor") + SMOOTHING * F.col("host_share")) / (F.col("n") + SMOOTHING)).alias("poor_share")))
    judged = salted_join(tree, templates, ["host", "template"], spread=["page_id"])
    verdict = F.when(F.col("poor_share") > MAX_POOR, F.lit("block")).otherwise(F.lit("allow"))
    by_tree = judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "poor_share")
    by_rule = split.filter("rule IS NOT NULL").select(
        "page_id", "host", "path", "rule", F.col("ruled").alias("verdict"),
        F.lit(None).cast("string").alias("template"), F.lit(None).cast("double").alias("poor_share"))
    return by_rule.unionByName(by_tree)

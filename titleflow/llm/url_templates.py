"""Blocks or allows URLs by rules, and by what the rules say about similar paths of the same host.

A rule names a host, which stands for its subdomains too, and the beginning of a path; the longest rule that fits decides. URLs
that no rule fits are judged by their path's template. Each host has a tree of templates, built in three steps:

1. Segments of digits, and mixed or long ones, become wildcards at once. Of the other segments, those that few of the URLs in their place have
   become wildcards too, so names of users or articles don't split the tree.
2. URLs decided by rules are the labels of the tree. A branch whose share of blocked URLs doesn't differ from its parent's by more than
   chance is merged with it and judged by the parent's labels.
3. A template is blocked if its share of blocked URLs, smoothed by the share among all labelled URLs, is high enough. Templates without
   labels are therefore judged by the general share only.

The host is what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased. A null URL, or one without ``://``, has an empty
host and path. Repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.expressions import lower_ascii
from titleflow.llm.tables import table
from titleflow.operators.joins import joined_by_weight
from titleflow.sources.scratch import saved

DEPTH = 8
"""Segments from this one on form one wildcard."""
RARE = 0.02
"""A segment becomes a wildcard if a smaller share of the URLs in its place have it."""
SURE = 2.0
"""Standard errors by which a branch must differ from its parent to be judged by its own labels."""
PRIOR = 4.0
"""Weight of the general share of blocked URLs, as a number of URLs."""
BLOCKED_FROM = 0.8

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null. Of rules of the same length, the first decides."""
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        cases.append((fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), none)


def segments(path: Column) -> Column:
    """The parts of a path, with wildcards for those that are variable by their looks: ``{n}`` for numbers, ``{x}`` for
    mixtures of letters and digits and for long parts."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    short = F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH - 1), F.array(F.lit("{rest}")))).otherwise(parts)
    return F.transform(short, lambda x: F.when(x == "{rest}", x).when(x.rlike(r"^[0-9]+(\.[A-Za-z]{1,5})?$"), F.regexp_replace(x, "^[0-9]+", "{n}"))
                       .when(x.rlike("[0-9]") | (F.length(x) > 24), F.lit("{x}")).otherwise(x))


def _start(parts: Column, length: Column) -> Column:
    return F.array_join(F.slice(parts, 1, length), "/")


def _with_wildcards(shapes: DataFrame) -> DataFrame:
    """(host, shape, labelled, blocked, urls, parts): ``parts`` is the shape with its rare segments as wildcards.

    A place is a position in the paths of a host with so many segments."""
    placed = shapes.select("host", "shape", "urls", F.size("shape").alias("size"), F.posexplode("shape").alias("at", "segment"))
    place = ["host", "size", "at"]
    values = placed.groupBy(*place, "segment").agg(F.sum("urls").alias("own"))
    usual = values.join(values.groupBy(*place).agg(F.sum("own").alias("all")), place).where(F.col("own") >= RARE * F.col("all"))
    # At most 1 / RARE segments per place are usual.
    usual = usual.groupBy("host", "size").agg(F.collect_set(F.struct("at", "segment")).alias("usual"))
    return shapes.withColumn("size", F.size("shape")).join(usual, ["host", "size"], "left").withColumn("parts", F.transform(
        "shape", lambda x, i: F.when(x.startswith("{") | F.array_contains("usual", F.struct(i.alias("at"), x.alias("segment"))), x)
        .otherwise("{w}"))).drop("usual", "size")


def _judged(templates: DataFrame) -> DataFrame:
    """(host, template, blocked_share) of templates (host, parts, labelled, blocked)."""
    general = templates.agg(F.sum("blocked"), F.sum("labelled")).first()
    share = (general[0] or 0) / (general[1] or 1)
    nodes = templates.select("host", "labelled", "blocked", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("parts")), lambda i: F.struct(i.alias("depth"), _start(F.col("parts"), i).alias("start")))).alias("node"))
    nodes = nodes.groupBy("host", "node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    path = templates.select("host", "parts", F.explode(F.transform(F.sequence(F.lit(0), F.size("parts")), lambda i: F.struct(
        i.alias("depth"), _start(F.col("parts"), i).alias("start")))).alias("node")).join(nodes, ["host", "node"])
    line = path.groupBy("host", "parts").agg(F.array_sort(F.collect_list(F.struct(
        F.col("node.depth").alias("depth"), F.col("labelled").cast("double").alias("labelled"), F.col("blocked").cast("double").alias("blocked")))).alias("line"))

    def judge(parent: Column, child: Column) -> Column:
        """The labels that count for the child: the parent's where both agree."""
        expected = parent["blocked"] / F.greatest(parent["labelled"], F.lit(1.0))
        error = F.sqrt(F.greatest(expected * (1 - expected), 1 / (parent["labelled"] + 1)) / F.greatest(child["labelled"], F.lit(1.0)))
        same = (child["labelled"] > 0) & (F.abs(child["blocked"] / F.greatest(child["labelled"], F.lit(1.0)) - expected) <= SURE * error)
        return F.when(same, parent).otherwise(child)

    labels = F.aggregate(F.slice("line", 2, DEPTH), F.get("line", F.lit(0)), judge)
    return line.withColumn("labels", labels).select("host", "parts", (
        (F.col("labels.blocked") + PRIOR * share) / (F.col("labels.labelled") + PRIOR)).alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, blocked_share) per row of ``pages`` (page_id, url). The last two are of the method,
    also where a rule decides."""
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = saved(split.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", segments(F.col("path"))), "urls")
    shapes = saved(urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("decided.rule").alias("labelled"),
        F.count_if(F.col("decided.verdict") == "block").alias("blocked")), "url-shapes")
    wild = saved(_with_wildcards(shapes), "url-templates")
    judged = _judged(wild.groupBy("host", "parts").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    known = saved(wild.join(judged, ["host", "parts"]).select(
        "host", "shape", "urls", F.concat(F.lit("/"), F.array_join("parts", "/")).alias("template"), "blocked_share"), "judged-templates")
    by_method = F.when(F.col("blocked_share") >= BLOCKED_FROM, "block").otherwise("allow")
    return joined_by_weight(urls, known, ["host", "shape"], "urls").select(
        "page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", by_method).alias("verdict"), "template", "blocked_share")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URLs."""
    return judge_urls(table(spark, folder, "pages"))

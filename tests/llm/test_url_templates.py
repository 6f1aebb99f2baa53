"""Verdicts on URLs. The URLs are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from titleflow.llm import url_templates
from titleflow.llm.url_templates import RULES, judge_urls

SCHEMA = "page_id long, url string, host string, labelled string, urls string"


def ruled(url):
    """Host, path and deciding rule of a URL, by plain string functions."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for _, rule in RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start) and len(rule) > len(best or ""):
            best = rule
    return host, path, best


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "http://COM/", "https://Example.com/en/1", "https://www.example.com/en/", "https://a.www.example.com/en/x",
            "ftp://shop.net/es/a?b=/fr/", "http://shop.net?x=/es/", "http://shop.net#/es/", "http://notcom/en/", "http://x.org/http://y.com/en/", "https://ÄÖ.net/fr/é",
            "http://x.net/es", "https://user@h.net:80/es/1", "://x.com/", "http://a.com/\n/b", "http://deep.org/" + "a/" * 5000, "http://long.org/" + "x" * 100_000]
    rows = [(i, u, "h", "l", "u") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame([*rows, rows[6], (None, "http://a.net/es/", None, None, None)], SCHEMA)).collect()
    assert len(got) == len(rows) + 2
    verdicts = {rule: verdict for verdict, rule in RULES}
    for r in got:
        if r["page_id"] is not None:
            assert (r["host"], r["path"], r["rule"]) == ruled(urls[r["page_id"]])
        assert r["verdict"] == verdicts.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block")


def test_method_learns_from_rules(spark):
    """A host's branch of blocked URLs blocks the rest of that branch only; names in its paths don't split it."""
    rng = random.Random(2)
    name = lambda: "".join(rng.choice("bcdfgklmnp") + rng.choice("aeiou") for _ in range(5))
    urls = [f"http://shop.org/cheap/{name()}/{rng.randrange(10**6)}.html" for _ in range(300)]
    urls += [f"http://shop.org/news/{name()}/{rng.randrange(10**6)}" for _ in range(300)]
    urls += [f"http://blog.org/{name()}" for _ in range(50)]
    pages = spark.createDataFrame([(i, u, None, None, None) for i, u in enumerate(urls)], SCHEMA)
    rules = [("block", f"shop.org/cheap/{c}") for c in "bcdf"] + [("allow", f"shop.org/news/{c}") for c in "bcdf"]
    got = judge_urls(pages, rules)
    unruled = got.where("rule is null").groupBy("host", F.split("path", "/")[1].alias("branch"), "verdict").count().where("host = 'shop.org'").collect()
    assert {(r["branch"], r["verdict"]) for r in unruled} == {("cheap", "block"), ("news", "allow")}
    assert {r["verdict"] for r in got.where("host = 'blog.org'").collect()} == {"allow"}
    assert {r["template"] for r in got.where("host = 'shop.org'").collect()} == {"/cheap/{w}/{n}.html", "/news/{w}/{n}"}


def test_empty_table_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    got = judge_urls(spark.createDataFrame([(1, "http://a.com/x", None, None, None)], SCHEMA), []).collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [(None, "allow")]


def test_method_runs_without_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    plan = pages.select(url_templates.deciding_rule(F.col("url"), F.col("url"), RULES), url_templates.segments(F.col("url")))
    assert "Python" not in plan._jdf.queryExecution().toString() and "Arrow" not in plan._jdf.queryExecution().toString()

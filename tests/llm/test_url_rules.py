"""URL rules against a plain search through all rules."""

from __future__ import annotations

import os
import random

import pytest

from reelhouse.llm import jobs, url_rules
from reelhouse.llm.url_rules import Rule
from table_checks import assert_same_rows, duck_rows, rows_of

RULES = [
    Rule("block", "com"),
    Rule("allow", "shop.com", "/en/"),
    Rule("block", "shop.com", "/en/old"),
    Rule("allow", "Shop.com", "/en/old/"),
    Rule("allow", "a.com", "/b"),
    Rule("block", "com", "/b/c"),  # as long as the one before: the longer host counts
    Rule("allow", "org"),
    Rule("block", "org"),
]


def plain_rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.host.lower()) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"), default=None)


def test_longest_rule_decides(spark, monkeypatch):
    draw = random.Random(1)
    hosts = ["shop.com", "www.SHOP.com", "workshop.com", "a.com", "x.a.com", "com", "org", "b.org", "info", ""]
    tails = ["", "/", "/en/", "/en", "/en/older?x=/de/", "/en/old/1#top", "/b", "/b/c/d", "/bc?", "#/en/", "?q=://x.org/"]
    urls = [f"{draw.choice(['http', 'https'])}://{host}{tail}" for host in hosts for tail in tails]
    urls += [None, "", "no scheme.com/", "://shop.com/en/", "http://a.com/" + "long/" * 20000, urls[0]]
    pages = spark.createDataFrame([(i, url, "given", "x") for i, url in enumerate(urls)], "id int, url string, host string, Rule string")

    def judged():
        return {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, RULES).collect()}

    found = judged()
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        rule = plain_rule(host.lower(), path)
        expected = (rule.host.lower() + rule.path, rule.verdict) if rule else (None, "allow")
        assert found[i] == (host.lower(), path, *expected), url
    monkeypatch.setattr(url_rules, "RULES_AT_ONCE", 3)
    assert judged() == found


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    assert url_rules.judge(pages, [], default="block").first().verdict == "block"
    assert url_rules.judge(pages.where("false"), RULES).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_verdicts_match_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of(jobs.page_verdicts(spark, tables)), duck_rows(tables, jobs.PAGE_VERDICTS_SQL))

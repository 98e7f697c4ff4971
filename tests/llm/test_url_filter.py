"""The digest array finds what a walk over all rules finds."""

from __future__ import annotations

import random

from quotelink.llm.url_filter import CRAWL_RULES, Rule, judge_urls


def plain(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_longest_rule_wins(spark):
    cases = [
        ("http://a.example.org/es/1", "a.example.org", "/es/", "example.org/es/", "block"),
        ("HTTP://Example.ORG/en/12?q=/es/", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://x.org", "x.org", "", None, "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://a.com/de/7#x", "a.com", "/de/7", "com/de/", "block"),
        ("https://a.com:80/de/7", "a.com:80", "/de/7", None, "allow"),
        ("no scheme.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("://?x", "", "", None, "allow"),
    ]
    cases[0] = (cases[0][0], cases[0][1], "/es/1", cases[0][3], cases[0][4])
    rows = [(i, c[0], "old") for i, c in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, CRAWL_RULES).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}
    assert judge_urls(pages.limit(0), CRAWL_RULES).count() == 0


def test_random_rules(spark):
    pick = random.Random(2)
    label = lambda: pick.choice("abc")
    rules = list({(h := ".".join(label() for _ in range(pick.randint(1, 3))), p := "/" + "".join(label() for _ in range(pick.randint(0, 3)))): Rule(pick.choice(["allow", "block"]), h, p) for _ in range(60)}.values())
    urls = [(i, ".".join(label() for _ in range(4)), "/" + "".join(label() for _ in range(4))) for i in range(500)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, h, p in urls], "page_id int, url string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    for i, host, path in urls:
        rule = plain(host, path, rules)
        assert len(rows[i].rule or "") == (len(rule.host + rule.path) if rule else 0)

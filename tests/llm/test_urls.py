from __future__ import annotations

import re

from barsmith.llm import urls

RULES = [*urls.DEFAULT_RULES, ("block", "a.b.example.org/x/y/z"), ("allow", "dup.example/"), ("block", "dup.example/"),
         ("block", "port.example:8080/"), ("block", "bare.example")]


def slow(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]) if m else ""
    path = m[2] if m else ""
    fits = []
    for verdict, rule in RULES:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fits.append((len(rule), len(rule_host), verdict, rule))
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts_match_a_slow_version(spark):
    found = ["http://x.NET/a", "https://m.example.net/en/1?q#f", "http://example.net/en", "http://example.net/english",
             "http://a.example.com/de/", "http://a.example.com/dex", "http://org/fr/x", "HTTP://ORG/fr/",
             "http://q.a.b.example.org/x/y/zebra", "http://q.a.b.example.org/x/y/", "net/", "", None, "http://",
             "http://net", "http://net?x=/", "http://dup.example/", "http://port.example:8080/x", "://net/",
             "http://bare.example", "http://u.bare.example/x", "http://a//net/", "x://y://net/", "http://.net/",
             "http://" + "a." * 3000 + "net/" + "b/" * 3000, "http://net/a\nb", "http://ÉXAMPLE.net/"]
    found += found[:5]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(found)], "page_id long, url string, host int")
    rows = {r.page_id: r for r in urls.judge_urls(pages, urls.rule_table(spark, RULES)).collect()}
    assert len(rows) == len(found)
    for i, url in enumerate(found):
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == slow(url), url


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://net/")], "page_id long, url string")
    none = urls.rule_table(spark, urls.DEFAULT_RULES).limit(0)
    assert [r.verdict for r in urls.judge_urls(pages, none).collect()] == ["allow"]
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, urls.DEFAULT_RULES)).count() == 0

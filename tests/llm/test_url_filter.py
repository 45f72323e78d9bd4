import re

from triplake.llm import url_filter as u

ODD = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG", "http://a.example.org/es/1?x=/fr/", "http://example.org/en/12#/de/", "http://org/",
       "http://notexample.org/es/", "http://x.com/de/", "http://x.com/fr/y", "http://com?/de/", "a://b://c.com/de/", "http://x.net/de/", "http://É.com/de/"]


def judge(url, rules, default="allow"):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = m.groups() if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, default)))


def test_verdicts_equal_a_plain_scan_of_the_rules(spark, data_root):
    rules = spark.createDataFrame(u.RULES, "host string, path string, verdict string")
    made = spark.createDataFrame([(i, x) for i, x in enumerate(ODD * 2)], "page_id long, url string")
    for pages in (made, spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"), spark.read.parquet(f"{data_root}/odd/pages.parquet")):
        rows = u.filter_urls(pages, rules).collect()
        assert len(rows) == pages.count()
        for r in rows:
            assert (r.host, r.path, r.rule, r.verdict) == judge(r.url, u.RULES), r.url


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert u.filter_urls(pages, rules, default="block").first().verdict == "block"
    assert u.filter_urls(pages.limit(0), rules).count() == 0

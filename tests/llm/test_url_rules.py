import re

from tidemark.llm.url_rules import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("allow", "a.com", "/de/x/y"), ("block", "net", "")]


def plain(url):
    """Try every rule."""
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), h + p, verdict) for verdict, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_equals_trying_every_rule(spark):
    hosts = ["example.org", "x.Example.ORG", "notexample.org", "a.com", "b.a.com", "com", "", "net", "x.net", "org:80", "u@a.com", ".", "É.org"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/3", "/en/", "/fr/1?x=/de/", "/de/", "/de/x/yz", "/de//x", "//", "?/de/", "#a", "/de/x/y#é\n"]
    urls = [f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in paths] + [None, "", "a.com/de/", "http:/a.com/", "x\n://a.com/de/"]
    pages = spark.createDataFrame([(u, "old", i) for i, u in enumerate(urls)], "url string, rule string, host int")
    for row in judge_urls(pages, RULES).collect():
        assert (row.host, row.path, row.rule, row.verdict) == plain(row.url), row
    assert judge_urls(pages.limit(0), RULES).count() == 0

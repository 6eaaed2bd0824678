"""Address rules against a plain comparison with every rule; the addresses are made up."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import urlrules


def plain(url, rules, default="allow"):
    """The verdict in the most direct way: try every rule."""
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fits = [(len(h) + len(p or ""), len(h), v, h + (p or "")) for h, p, v in rules
            if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


URLS = ["https://example.org/en/12?x=1", "http://a.EXAMPLE.org/es/", "http://a.example.org/es", "http://myexample.org/es/1", "http://x.org",
        "http://x.org?q=/", "https://x.com/fr/1#de", "https://x.com/de/1", "https://x.net/a://b", None, "", "no address", "a.org/x", "://", "http://",
        "http://com/de/", "http://É.com/fr/", "http://x.com:80/fr/", "http://user@x.com/fr/", "http://x.org./", "line\nbreak://x.org/\n/y",
        "http://x.org/" + "a/" * 50_000, "http://" + "a." * 5000 + "com/de/", "http://x.org/en/1", "http://x.org/en/1"]


def test_verdicts_match_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(5)
    hosts = ["org", "com", "x.org", "y.x.org", "example.org", "x.com", "org."]
    rules = urlrules.SITE_RULES + [(rng.choice(hosts), rng.choice(["", "/", "/a", "/a/", "/en/1", "/en/12", "/en/1/", None, "b"]),
                                    rng.choice(["allow", "block"])) for _ in range(40)] + [("", "/", "block"), (None, "/", "block")]
    urls = URLS + [f"http://{rng.choice(['', 'y.', 'z.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/a', '/ab/c', '/en/1', '/en/12/3', '/a/'])}"
                   for _ in range(300)]
    # Columns named like the result and like intermediate ones.
    pages = spark.createDataFrame([(k, u, "mine", 1) for k, u in enumerate(urls)], "page_id long, url string, _host string, filter int")
    for chosen in (urlrules.SITE_RULES, rules):
        table = spark.createDataFrame(chosen, urlrules.RULE)
        expected = [plain(u, chosen) for u in urls]
        got = urlrules.judge_urls(pages, table).orderBy("page_id").collect()
        assert [tuple(r["filter"]) for r in got] == expected and {r["_host"] for r in got} == {"mine"}
    monkeypatch.setattr(urlrules, "BLOCK_RULES", 7)  # many blocks of rules give the same verdicts
    got = urlrules.judge_urls(pages, table).orderBy("page_id").collect()
    assert [tuple(r["filter"]) for r in got] == expected


@pytest.mark.parametrize("default", ["allow", "block"])
def test_without_rules_or_pages(spark, default):
    pages = spark.createDataFrame([(1, "http://x.org/")], "page_id long, url string")
    none = spark.createDataFrame([], urlrules.RULE)
    assert tuple(urlrules.judge_urls(pages, none, default=default).head()["filter"]) == ("x.org", "/", None, default)
    assert urlrules.judge_urls(pages.limit(0), none).count() == 0

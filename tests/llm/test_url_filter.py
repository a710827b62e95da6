import pytest

from tablescope.llm import url_filter

URLS = [
    "http://a.example.net/en/1?x=/de/",
    "https://EXAMPLE.net/de/",
    "http://example.net",
    "http://notexample.com/de/1",
    "http://www.example.com/de/1#top",
    "http://example.com/d",
    "ftp://x.org/fr/",
    "http://x.org/fr",
    "net/",
    "http:///net/",
    "http://net/",
    "http://a..net/x\ny",
    "x://y://net/",
    "",
    None,
    "http://example.net/en/",
    "http://example.net/en/",
]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("full", [False, True])
def test_matches_a_plain_reading_of_the_rules(spark, monkeypatch, full):
    """Also when the filter lets everything through to the join."""
    if full:
        monkeypatch.setattr(url_filter.BlockedBloomFilter, "__contains__", lambda self, key: True)
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == [(i, *plain_verdict(u)) for i, u in enumerate(URLS)]


def test_empty_tables(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in url_filter.judge_urls(pages, rules).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_filter_has_no_false_negatives():
    bloom = url_filter.BlockedBloomFilter(2000)
    for i in range(2000):
        bloom.add(f"host{i}/")
    assert all(f"host{i}/" in bloom for i in range(2000))
    assert sum(f"other{i}/" in bloom for i in range(2000)) < 100

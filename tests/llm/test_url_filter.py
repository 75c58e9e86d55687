"""Address rules against a plain look at every rule."""

import random
import re

import duckdb
import pytest

from quayside.llm import url_filter


def judged(url, rules, otherwise):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h + p), h + p, v) for h, p, v in rules if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, None, otherwise))
    return host, path, best[1], best[2]


def made_up_urls():
    rng = random.Random(11)
    hosts = ["a.org", "B.a.org", "x.b.a.org", "aa.org", "org", ".org", "a.org.", "a.org:80", "ä.de", "Ö.ä.de", ""]
    urls = [None, "", "no scheme", "://", "http://", "http://a.org", "http://a.org?q=/x/", "http://a.org#/x/", "x://a.org/u://b.org/"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x/y', '/X/', '/é/1', '/é/12?z', '//'])}" for _ in range(300)]
    return urls + ["http://a.org/" + "x/" * 50_000]


@pytest.mark.parametrize("letters", [url_filter.BROADCAST_LETTERS, 0])  # with and without copying the list to all tasks
def test_equals_a_look_at_every_rule(spark, monkeypatch, letters):
    monkeypatch.setattr(url_filter, "BROADCAST_LETTERS", letters)
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("b.a.org", "/x/", "allow"), ("a.org", "/é/1", "block"),
             ("ä.de", "", "block"), ("ä.de", "/x/y", "allow"), (None, "/", "block")]
    rules += [(f"h{i}.net", f"/p{i}", "block") for i in range(500)]
    urls = made_up_urls() + ["http://h7.net/p7", "http://www.h7.net/p77", "http://h7.net/p8"]
    rows = [(i if i % 9 else None, url, "x", "y") for i, url in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string").repartition(5)
    got = url_filter.judge_addresses(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "block").collect()
    want = [(page, *judged(url, rules, "block")) for page, url, *_ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    pages, rules = "page_id long, url string", "host string, path string, verdict string"
    some = spark.createDataFrame([(1, "http://a.org/")], pages)
    assert url_filter.judge_addresses(spark.createDataFrame([], pages), spark.createDataFrame(url_filter.RULES, rules)).count() == 0
    assert [tuple(r) for r in url_filter.judge_addresses(some, spark.createDataFrame([], rules)).collect()] == [(1, "a.org", "/", None, "allow")]


def test_pages_equal_their_statement(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{sf001}/pages.parquet'")
    got = sorted(map(tuple, url_filter.judged_pages(spark, sf001).collect()), key=repr)
    assert got == sorted(con.execute(url_filter.ADDRESS_RULES_SQL).fetchall(), key=repr)

"""Hosts without labelled pages.  All addresses here are made up for the tests."""

from __future__ import annotations

from heatlens.llm import host_reputation


def test_hosts_without_outcomes_are_judged_by_their_domain(spark):
    urls = [f"http://{host}.bad.com/de/{i}" for host in "ab" for i in range(300)]
    urls += [f"http://w{site}.good{site}.com/fr/{i}" for site in range(20) for i in range(30)]
    asked = {"http://c.bad.com/en/x": "block", "http://new.good3.com/en/x": "allow", "http://fresh.com/en/x": "allow",
             "http://unknown.net/x": "allow", "nothing": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string")
    found = {r.url: r.verdict for r in host_reputation.filter_urls(pages).collect()}
    assert {u: found[u] for u in asked} == asked


def test_nothing_is_known_of_a_suffix_without_outcomes(spark):
    """Nearly all labelled pages are bad, but none of them is below the suffix asked for."""
    urls = [f"http://s{i % 9}.com/de/{i}" for i in range(900)] + ["http://unknown.net/x", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.verdict for r in host_reputation.filter_urls(pages).collect()}
    assert found["http://unknown.net/x"] == found[None] == "allow"
    undecided = spark.createDataFrame([("http://a.net/x",), (None,)], "url string")
    assert {r.verdict for r in host_reputation.filter_urls(undecided).collect()} == {"allow"}

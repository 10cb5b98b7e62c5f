"""Verdicts on addresses, against reference SQL and a brute-force search over made-up rules."""

import itertools
import random

import pytest

from tessera.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_page_verdicts(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(page_verdicts(spark, path), path, PAGE_VERDICTS_SQL)


# Addresses and rules made up for these tests.
URLS = [None, "", "no address", "http://", "HTTP://A.B.Com", "x://b.com/", "http://b.com?q=/a/", "http://b.com/a#/", "http://b.com/a/b/c?x://y",
        "http://xb.com/a/", "http://b.com." + "/a" * 5000, "http://" + "b." * 3000 + "com/a/", "http://É.com/a/", "http://b.com//a/", "a\nb://b.com/a\nb/"]


def test_judge_urls_equals_brute_force(spark):
    pick = random.Random(5)
    hosts, paths = ["com", "b.com", "a.b.com", "", "é.com", "É.com", "com."], ["", "/", "/a", "/a/", "/a/b", "//", "/a\n"]
    rules = [(h, p, pick.choice(["allow", "block"])) for h, p in itertools.product(hosts, paths) if pick.random() < 0.6]
    rules += [("b.com", "/a/", "allow"), ("b.com", "/a/", "block")]
    rows = [(pick.choice([None, i, 1]), u) for i, u in enumerate(URLS * 2 + [f"h://{h}{p}" for h, p in itertools.product(hosts, paths)])]

    def judge(url):
        rest = url.partition("://")[2] if url else ""
        host = rest
        for c in "/?#":
            host = host.partition(c)[0]
        path = rest[len(host):].partition("?")[0].partition("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or h and host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[3:] if fits else (None, "deny")))

    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, rule string, rows int")
    given = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    assert sorted(map(tuple, judge_urls(pages, given, "deny").collect()), key=str) == sorted(((i, *judge(u)) for i, u in rows), key=str)
    assert judge_urls(pages.limit(0), given).count() == 0
    assert {r.verdict for r in judge_urls(pages, given.limit(0)).collect()} == {"allow"}

"""Crawl-table operators: merge laws, URL policy, links, pagination, streaks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lotwise.functions.urls import is_ad_url, is_blocked
from lotwise.operators import crawl

T0 = dt.datetime(2026, 3, 1, 10, 0)


def _frontier(spark, rows):
    return spark.createDataFrame(rows, "url string, source_site string, body_type string, discovered_at timestamp_ntz")


def test_merge_frontier_first_discovery_wins_and_is_idempotent(spark):
    rows = [("u1", "listly", "car", T0), ("u1", "listly", "", T0 - dt.timedelta(hours=1)),
            ("u2", "listly", "", T0), ("u2", "listly", "van", T0), ("u2", "listly", "suv", T0),
            ("u2#gallery", "listly", "car", T0)]
    merged = crawl.merge_frontier(_frontier(spark, rows))
    got = {r.url: (r.body_type, r.discovered_at) for r in merged.collect()}
    assert got == {"u1": ("", T0 - dt.timedelta(hours=1)), "u2": ("suv", T0), "u2#gallery": ("car", T0)}
    again = crawl.merge_frontier(merged.unionByName(_frontier(spark, rows)))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_upsert_pages_latest_wins_even_when_failed(spark):
    schema = "url string, source_site string, status int, fetched_at timestamp_ntz, html string"
    rows = [("u", "listly", 200, T0, "<p>ok</p>"), ("u", "listly", 429, T0 + dt.timedelta(1), "busy"),
            ("v", "listly", 200, T0, "<p>a</p>"), ("v", "listly", 200, T0, "<p>longer</p>"),
            ("w", "listly", 0, T0, None)]
    out = {r.url: (r.status, r.html) for r in crawl.upsert_pages(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"u": (429, None), "v": (200, "<p>longer</p>"), "w": (0, None)}


def test_url_policy(spark):
    # What decides is where a term stands: in the path, in the query, or in a part that does not count.
    on = {"listly": "https://www.listly.example.com", "motorbay": "https://www.motorbay.example.com"}
    paths = {
        "listly": {"/": False, "/promote": True, "/x/promoted-vans": True, "/help?next=/confirm": True, "/ad/one/two/delete": False,
                   "/ad/one/delete/two": True, "/gclid=5/x": False, "/x?gclid=5": True, "/x#gclid=5": False, "/x?GCLID=5": False,
                   "/x?abc=5": True, "/x?a=1-&b=-2": False, "/x?a=--": True, "/sug.php": False},
        "motorbay": {"/sug.php": True, "/sug.php/more": True, "/buy/sug.php": False, "/x?a=--": False, "/promote": False},
    }
    cases = [(on[site] + path, site, want) for site, own in paths.items() for path, want in own.items()]
    df = spark.createDataFrame(cases, "url string, site string, want boolean")
    got = df.select("want", is_blocked(F.col("url"), F.col("site")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_ad_urls_reject_look_alike_hosts(spark):
    cases = [
        ("https://www.listly.example.com/en/ad/axio-1", "listly", True),
        ("https://m.listly.example.com/en/ad/axio-1", "listly", True),
        ("https://www.listly.example.com.evil.example.net/en/ad/axio-1", "listly", False),
        ("https://notlistly.example.com/en/ad/axio-1", "listly", False),
        ("https://www.listly.example.com/en/ad/axio-1/delete", "listly", False),
        ("https://www.motorbay.example.com/buy/axio-2012-123", "motorbay", True),
        ("https://www.motorbay.example.com/buy/axio", "motorbay", False),
    ]
    df = spark.createDataFrame(cases, "url string, site string, want boolean")
    got = df.select("want", is_ad_url(F.col("url"), F.col("site")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_links_and_pagination(spark):
    schema = ("url string, source_site string, category string, page int, status int, "
              "fetched_at timestamp_ntz, html string, crawl_id long")
    good = ('<a href="/en/ad/a-1">a</a><a href="https://www.listly.example.com/en/ad/b-2?ref=x#g">b</a>'
            '<!-- <a href="/en/ad/hidden-3">h</a> --><script>var s="<a href=\'/en/ad/js-4\'>";</script>'
            '<a href="/en/ad/c-5/report">r</a><a href="https://www.listly.example.com.x.example.net/en/ad/d-6">d</a>')
    rows = [("p1", "listly", "cars", 1, 200, T0, good, 1), ("p2", "listly", "cars", 2, 200, T0, good, 1),
            ("p3", "listly", "cars", 3, 500, T0, None, 1), ("p4", "listly", "cars", 4, 200, T0, good, 1),
            ("q1", "listly", "vans", 1, 200, T0, "<p>No ads found</p>", 1)]
    pages = spark.createDataFrame(rows, schema)
    links = crawl.extract_links(pages)
    got = sorted((r.page_url, r.ad_url) for r in links.collect())
    ads = ["https://www.listly.example.com/en/ad/a-1", "https://www.listly.example.com/en/ad/b-2"]
    assert got == sorted([(p, a) for p in ("p1", "p2", "p4") for a in ads])
    kept = crawl.trim_pagination(pages, links)
    assert sorted((r.category, r.page, r.body_hint) for r in kept.collect()) == [("cars", 1, "car"), ("cars", 2, "car")]


def _brute_force_streaks(rows):
    out, by_run = {}, {}
    for run, seq, status in rows:
        by_run.setdefault(run, []).append((seq, status))
    for run, items in by_run.items():
        streak = 0
        for seq, status in sorted(set(items)):
            streak = streak + 1 if status == 429 else 0
            out[(run, seq)] = streak
    return out


def test_streaks_match_a_sequential_loop_across_chunks(spark):
    rng = random.Random(7)
    rows = []
    for run in (1, 2):
        for seq in range(1, 400):
            if rng.random() < 0.1:
                continue
            rows.append((run, seq, 429 if rng.random() < 0.6 else 200))
    rows += rows[:20]
    log = spark.createDataFrame([(r, s, "u", st, 1000 if s == 50 else None, True, T0, "listly")
                                 for r, s, st in rows],
                                "run_id long, seq long, url string, status int, retry_after int, "
                                "has_body boolean, logged_at timestamp_ntz, source_site string")
    want = _brute_force_streaks(rows)
    for chunk in (8, 1 << 16):
        got = {(r.run_id, r.seq): r.streak for r in crawl.throttle_streaks(log, chunk=chunk).collect()}
        assert got == want
    alerts = crawl.throttle_alerts(crawl.throttle_streaks(log, chunk=8)).collect()
    assert sum(1 for a in alerts if a.length >= 5) == sum(1 for v in want.values() if v == 5)

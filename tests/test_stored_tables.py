"""Tables that outlive their jobs: the state must not depend on how and how often rows arrive (urls and pages are invented)."""

import datetime as dt
import os
import random

import pytest

from lotwise.operators import crawl
from lotwise.plans import crawl_jobs
from lotwise.schemas import FRONTIER, TABLES
from lotwise.sources.stored import StoredTable
from lotwise.sources.tables import read_table, table_path
from lotwise.streaming import jobs

AT = dt.datetime(2026, 4, 2, 7, 0)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _discoveries(rng, n):
    return [(f"u{rng.randrange(40)}", "listly", rng.choice(["", "car", "van"]), AT + dt.timedelta(minutes=rng.randrange(50))) for _ in range(n)]


def test_rows_in_any_order_and_again_give_one_row_for_each_key(spark, tmp_path):
    rng = random.Random(1)
    rows = _discoveries(rng, 200)
    expected = {}
    for url, site, kind, at in rows:
        best = (at, kind == "", kind)
        expected[url] = min(expected.get(url, best), best)
    states = []
    for run, cuts in enumerate([[0, 200], [0, 150, 155, 160, 200], [0, 3, 100, 200]]):
        rng.shuffle(rows)
        table = StoredTable(spark, str(tmp_path / str(run)), FRONTIER, crawl.merge_frontier)
        assert table.read().count() == 0
        for low, high in zip(cuts, cuts[1:]):
            table.add(spark.createDataFrame(rows[low:high], FRONTIER))
        table.add(spark.createDataFrame(rows[:5], FRONTIER))
        states.append(_rows(StoredTable(spark, str(tmp_path / str(run)), FRONTIER, crawl.merge_frontier).read()))
        gone = table.unused_parts()
        assert gone and all(os.path.isdir(p) for p in gone)
    assert states[0] == states[1] == states[2] == sorted(((u, "listly", kind, at) for u, (at, _, kind) in expected.items()), key=str)


def test_small_additions_leave_the_large_part_alone(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), FRONTIER, crawl.merge_frontier)
    table.add(spark.createDataFrame([(f"u{i}", "listly", "", AT) for i in range(100)], FRONTIER))
    whole = table._published()[1]["whole"]
    for i in range(3):
        table.add(spark.createDataFrame([(f"u{i}", "listly", "car", AT - dt.timedelta(days=1)), (f"new{i}", "listly", "", AT)], FRONTIER))
    assert table._published()[1]["whole"] == whole and table._published()[1]["changes"]
    got = {r.url: r.body_type for r in table.read().collect()}
    assert len(got) == 103 and [got[f"u{i}"] for i in range(4)] == ["car", "car", "car", ""]


def test_a_job_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), FRONTIER, crawl.merge_frontier)
    table.add(spark.createDataFrame([("u", "listly", "", AT)], FRONTIER))
    broken = spark.createDataFrame([("v", "listly", "", AT)], FRONTIER).selectExpr("url", "source_site", "raise_error('lost') as body_type", "discovered_at")
    with pytest.raises(Exception, match="lost"):
        table.add(broken)
    assert [r.url for r in table.read().collect()] == ["u"]


def _write(spark, root, name, rows):
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame([tuple(r.get(f.name) for f in TABLES[name].fields) for r in rows], TABLES[name]).write.parquet(table_path(str(root), name))


def _crawl(number):
    """Category pages, a sitemap and fetches of one crawl; crawls overlap."""
    ad = lambda i: f"https://www.listly.example.com/en/ad/car-{i}"
    at = AT + dt.timedelta(days=number)
    pages = [{"url": f"https://www.listly.example.com/cars?page={p}", "source_site": "listly", "category": "cars", "page": p, "status": 200, "fetched_at": at,
              "crawl_id": number, "html": "".join(f'<a href="{ad(number + i)}">x</a>' for i in range(3)) if p == 1 else ""} for p in (1, 2)]
    listed = f"<urlset><url><loc>{ad(number)}</loc></url><url><loc>{ad(10)}</loc></url></urlset>".encode()
    files = [{"sitemap_url": f"s{number}.xml", "source_site": "listly", "fetched_at": at - dt.timedelta(hours=1), "content": listed},
             {"sitemap_url": f"broken{number}.xml", "source_site": "listly", "fetched_at": at, "content": b"<urlset><url>"}]
    fetches = [{"url": ad(number), "source_site": "listly", "status": 200 if number else 500, "fetched_at": at, "html": "<p>x</p>"},
               {"url": ad(1), "source_site": "listly", "status": 404 if number == 2 else 200, "fetched_at": at, "html": "<p>y</p>"},
               {"url": ad(99), "source_site": "listly", "status": 200, "fetched_at": at, "html": "<p>never listed</p>"}]
    return pages, files, fetches


def test_crawls_in_any_order_end_in_the_same_state(spark, tmp_path):
    for i in range(3):
        for name, rows in zip(("index_pages", "sitemaps", "page_fetches"), _crawl(i)):
            _write(spark, tmp_path / f"crawl{i}", name, rows)
    states = []
    for order in ([0, 1, 2], [2, 0, 1, 0, 2]):
        store = str(tmp_path / f"store{len(order)}")
        for i in order:
            found = crawl_jobs.refresh_crawl_store(spark, str(tmp_path / f"crawl{i}"), store)
        states.append(_rows(found))
        assert {r.sitemap_url for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/skipped-sitemaps").collect()} == {"broken0.xml", "broken1.xml", "broken2.xml"}
        assert crawl_jobs.stored_pages(spark, store).read().count() == 4
    assert states[0] == states[1]
    got = {r[0].rsplit("-", 1)[1]: r[2:] for r in states[0]}
    hour = dt.timedelta(hours=1)
    assert got == {  # the sitemap of an ad's first crawl came an hour before its category page
        "0": ("", AT - hour, 500, True), "1": ("car", AT, 404, True), "2": ("car", AT, 200, False), "3": ("car", AT + dt.timedelta(days=1), None, True),
        "4": ("car", AT + dt.timedelta(days=2), None, True), "10": ("", AT - hour, None, True)}


def test_a_first_run_without_any_input(spark, tmp_path):
    assert crawl_jobs.refresh_crawl_store(spark, str(tmp_path / "nothing"), str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("files", [1, 5])
def test_crawl_progress_does_not_depend_on_batches(spark, data_dir, tmp_path, files):
    source = os.path.join(data_dir, "sf0.001")
    frontier, fetches = read_table(spark, source, "frontier"), read_table(spark, source, "page_fetches").drop("html")
    # An url without fetches, fetches of an unknown url, and everything twice.
    root = str(tmp_path / "root")
    for name, rows in (("frontier", frontier), ("page_fetches", read_table(spark, source, "page_fetches"))):
        rows.unionByName(rows).repartition(files).write.parquet(table_path(root, name))
    got = {r[0]: tuple(r)[1:] for r in jobs.crawl_progress_stream(spark, root, str(tmp_path / "c"), str(tmp_path / "s")).collect()}
    sites, last = {}, {}
    for r in sorted(frontier.collect(), key=lambda r: (r.discovered_at, r.body_type == "", r.body_type, r.source_site)):
        sites.setdefault(r.url, r.source_site)
    for r in fetches.collect():
        last[r.url] = max(last.get(r.url, (r.fetched_at, r.status)), (r.fetched_at, r.status))
    for site, counts in got.items():
        urls = [u for u, s in sites.items() if s == site]
        seen = [last[u] for u in urls if u in last]
        live = sum(status == 200 for _, status in seen)
        assert counts == (len(urls), live, len(seen) - live, len(urls) - len(seen), max((at for at, _ in seen), default=None))
    assert got.keys() == set(sites.values())
    again = jobs.crawl_progress_stream(spark, root, str(tmp_path / "c"), str(tmp_path / "s"))
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == got

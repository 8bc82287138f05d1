"""Crawl jobs over small stored tables that the tests write (urls and pages are invented)."""

import datetime as dt
import gzip

from lotwise.operators import crawl
from lotwise.plans import crawl_jobs
from lotwise.schemas import TABLES
from lotwise.sources import csv_io, sitemaps

AT = dt.datetime(2026, 4, 2, 7, 0)


def _store(spark, root, name, rows):
    spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def _index_page(site, category, page, ads):
    base = {"listly": "https://www.listly.example.com/en/ad/", "motorbay": "https://www.motorbay.example.com/buy/"}[site]
    links = "".join(f'<a href="{base}{ad}">x</a>' for ad in ads)
    row = {"url": f"https://{site}/{category}/{page}", "source_site": site, "category": category, "page": page, "status": 200,
           "fetched_at": AT, "html": links, "crawl_id": 1}
    return tuple(row[f.name] for f in TABLES["index_pages"].fields)


def test_new_links_are_counted_per_site(spark, tmp_path):
    _store(spark, tmp_path, "index_pages", [
        _index_page("listly", "cars", 1, ["one-1", "two-2"]), _index_page("listly", "cars", 2, ["two-2", "three-3"]),
        _index_page("motorbay", "cars", 1, ["four-4", "five-5", "six-6"])])
    got = {(r.source_site, r.page): (r.links_found, r.links_new) for r in crawl_jobs.harvest_index_pages(spark, str(tmp_path)).collect()}
    assert got == {("listly", 1): (2, 2), ("listly", 2): (2, 1), ("motorbay", 1): (3, 3)}


def test_a_first_crawl_has_no_page_store(spark, tmp_path):
    row = {"url": "u", "source_site": "listly", "body_type": "car", "discovered_at": AT}
    _store(spark, tmp_path, "frontier", [tuple(row[f.name] for f in TABLES["frontier"].fields)])
    assert [r.pending for r in crawl_jobs.pending_urls(spark, str(tmp_path)).collect()] == [True]
    assert crawl_jobs.plan_fetch_batch(spark, str(tmp_path)).count() == 1


def test_pending_work_does_not_read_pages(spark, data_dir):
    for job in (crawl_jobs.pending_urls, crawl_jobs.fetch_summary, crawl_jobs.plan_fetch_batch):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "html" not in plan


def test_ingested_pages_are_compacted(spark, tmp_path):
    rows = [{"url": "u", "source_site": "listly", "status": 200, "fetched_at": AT, "html": "<p>a</p><script>b</script>"},
            {"url": "v", "source_site": "listly", "status": 429, "fetched_at": AT, "html": None}]
    _store(spark, tmp_path, "page_fetches", [tuple(r[f.name] for f in TABLES["page_fetches"].fields) for r in rows])
    got = {r.url: (r.status, r.html) for r in crawl_jobs.ingest_page_fetches(spark, str(tmp_path)).collect()}
    assert got["v"] == (429, None) and got["u"][0] == 200 and "script" not in got["u"][1] and "<p>a</p>" in got["u"][1]


def test_broken_sitemaps_are_skipped():
    good = b"<urlset><url><loc>x</loc></url></urlset>"
    assert sitemaps.parse_sitemap(gzip.compress(good)) == (True, ["x"])
    packed = gzip.compress(good * 50)
    for i in range(len(packed)):  # damaged on purpose, one byte at a time
        sitemaps.parse_sitemap(packed[:i] + bytes([packed[i] ^ 255]) + packed[i + 1:])
    assert sitemaps.parse_sitemap(b'<?xml version="1.0" encoding="no-such"?><urlset/>') == (False, [])


def test_csv_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([("  a b ", 1), ("\tc\n", 2)], "text string, n int")
    path = csv_io.write_csv(df, str(tmp_path / "out"), ["text", "n"])
    assert sorted(map(tuple, csv_io.read_csv(spark, path, df.schema, ["n"]).collect()), key=lambda r: r[1]) == [("  a b ", 1), ("\tc\n", 2)]


def test_upsert_without_pages_gives_the_same_statuses(spark, data_dir):
    attempts = spark.read.parquet(f"{data_dir}/sf0.001/page_fetches.parquet")
    columns = ["url", "source_site", "status", "fetched_at"]
    assert sorted(crawl.upsert_pages(attempts).select(columns).collect()) == sorted(crawl.upsert_pages(attempts, html=False).select(columns).collect())

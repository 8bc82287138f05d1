"""CSV round trip, sitemap files, fetch sampling, harvest laws and valuation bands."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from lotwise.operators import crawl, valuation
from lotwise.plans import crawl_jobs
from lotwise.schemas import LISTING
from lotwise.sources import csv_io, sitemaps
from lotwise.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, 10, 0)


def _listing(spark, **over):
    row = {f.name: None for f in LISTING.fields}
    row.update(listing_id="a1", source_site="listly", url="https://www.listly.example.com/en/ad/a1",
               scrape_timestamp=T0, is_negotiable=False, options=[], parse_warnings=[])
    row.update(over)
    return row


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [_listing(spark, title='He said "hi", then\nleft', description="ünïcödé, 漢字 | pipe",
                     price_lkr=123, year=2015, options=["A/C", "Power, Steering"], parse_warnings=["missing_model"]),
            _listing(spark, url="https://www.listly.example.com/en/ad/a2", title="", description=None)]
    df = spark.createDataFrame(rows, LISTING)
    path = str(tmp_path / "export")
    csv_io.write_csv(df, path, [f.name for f in LISTING.fields])
    back = {r.url: r for r in csv_io.read_csv(spark, path, csv_io.LISTING_CSV,
                                              csv_io.REQUIRED_LISTING_COLUMNS).collect()}
    first = back["https://www.listly.example.com/en/ad/a1"]
    assert first.title == 'He said "hi", then\nleft' and first.description == "ünïcödé, 漢字 | pipe"
    assert first.options == "A/C|Power, Steering" and first.price_lkr == 123 and first.year == 2015
    second = back["https://www.listly.example.com/en/ad/a2"]
    assert second.title is None and second.description is None and second.options is None


def test_csv_read_fails_without_required_column_or_file(spark, tmp_path):
    df = spark.createDataFrame([("x", "listly")], "listing_id string, source_site string")
    path = str(tmp_path / "partial")
    csv_io.write_csv(df, path, ["listing_id", "source_site"])
    with pytest.raises(ValueError):
        csv_io.read_csv(spark, path, csv_io.LISTING_CSV, csv_io.REQUIRED_LISTING_COLUMNS)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, str(tmp_path / "missing"), csv_io.LISTING_CSV, ["url"])


def test_sitemaps_gzip_plain_and_malformed(spark):
    xml = ('<?xml version="1.0"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
           '<url><loc>\n https://www.listly.example.com/en/ad/car-1 \n</loc></url>'
           '<url><loc>https://www.listly.example.com/en/ad/car-1/edit</loc></url>'
           '<url><loc>https://www.listly.example.com/en/shops/x</loc></url>'
           '<url><loc>https://www.listly.example.com/en/ad/car-2?utm_source=feed</loc></url>'
           '<url><loc>https://www.listly.example.com/en/ad/car-3?page=2</loc></url></urlset>').encode()
    assert sitemaps.parse_sitemap(gzip.compress(xml))[0]
    assert sitemaps.parse_sitemap(xml[:-20]) == (False, [])
    files = spark.createDataFrame([("s1.xml.gz", "listly", T0, gzip.compress(xml)), ("s2.xml", "listly", T0, xml),
                                   ("s3.xml", "listly", T0, xml[:-20])],
                                  "sitemap_url string, source_site string, fetched_at timestamp_ntz, content binary")
    urls = sorted(r.url for r in sitemaps.scan_sitemaps(files).collect())
    assert urls == ["https://www.listly.example.com/en/ad/car-1", "https://www.listly.example.com/en/ad/car-3?page=2"]
    assert [r.sitemap_url for r in sitemaps.skipped_files(sitemaps.parse_sitemaps(files)).collect()] == ["s3.xml"]


def test_fetch_batch_is_pending_only_seeded_and_sized(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    frontier, store = read_table(spark, root, "frontier"), crawl.upsert_pages(read_table(spark, root, "page_fetches"))
    pending = crawl.pending_urls(frontier, store)
    n_pending = pending.where("pending").count()
    a = {r.url for r in crawl.sample_fetch_batch(frontier, store, n=20, seed=1).collect()}
    b = {r.url for r in crawl.sample_fetch_batch(frontier, store, n=20, seed=1).collect()}
    c = {r.url for r in crawl.sample_fetch_batch(frontier, store, n=20, seed=2).collect()}
    assert len(a) == min(20, n_pending) and a == b and a != c
    done = {r.url for r in pending.where(~F.col("pending")).collect()}
    assert not (a & done)
    everything = crawl.sample_fetch_batch(frontier, store, n=10 ** 6, seed=3).count()
    assert everything == n_pending


def test_harvest_counts_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    report = crawl_jobs.harvest_index_pages(spark, root).collect()
    known = read_table(spark, root, "frontier").select("url").distinct().count()
    assert sum(r.links_new for r in report) == report[0].frontier_size - known
    assert all(r.links_new <= r.links_found for r in report)


def test_band_edges(spark):
    df = spark.createDataFrame([(3, 50000.0), (4, 50001.0), (101, -5.0), (-1, 10000000.0), (None, None)],
                               "vehicle_age int, mileage_km double")
    got = [(r[0], r[1]) for r in df.select(
        valuation.band("vehicle_age", valuation.AGE_EDGES, valuation.AGE_LABELS),
        valuation.band("mileage_km", valuation.MILEAGE_EDGES, valuation.MILEAGE_LABELS)).collect()]
    assert got == [("new", "low"), ("young", "med1"), (None, None), (None, "high"), (None, None)]

"""Streams end equal to their batch jobs, and a restart neither loses nor repeats work."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotwise.operators import crawl
from lotwise.operators.listings import current_listings
from lotwise.plans import crawl_jobs
from lotwise.schemas import TABLES
from lotwise.sources.tables import read_table, table_path
from lotwise.streaming import jobs

AT = dt.datetime(2026, 4, 2, 7, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_streams_equal_batch_merges_and_survive_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    cases = [
        (jobs.page_store_stream_upsert, crawl.upsert_pages(read_table(spark, root, "page_fetches"))),
        (jobs.frontier_stream_merge, crawl.merge_frontier(read_table(spark, root, "frontier"))),
        (jobs.listings_stream_current, current_listings(read_table(spark, root, "listings")).select(
            "url", "listing_id", "source_site", "scrape_timestamp", "price_lkr", "views", "mileage_km", "year")),
    ]
    for i, (job, batch) in enumerate(cases):
        ckpt, sink = str(tmp_path / f"c{i}"), str(tmp_path / f"s{i}")
        first = _rows(job(spark, root, ckpt, sink))
        assert first == _rows(batch)
        assert _rows(job(spark, root, ckpt, sink)) == first


def test_throttle_alerts_and_windows_equal_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    alerts = jobs.throttle_alerts_stream(spark, root, str(tmp_path / "c1"), str(tmp_path / "s1"))
    batch = crawl.throttle_alerts(crawl.throttle_streaks(read_table(spark, root, "fetch_log")))
    assert _rows(alerts) == _rows(batch)
    again = jobs.throttle_alerts_stream(spark, root, str(tmp_path / "c1"), str(tmp_path / "s1"))
    assert _rows(again) == _rows(batch)

    windows = jobs.fetch_outcomes_windowed(spark, root, str(tmp_path / "c2"), str(tmp_path / "s2"))
    health = crawl_jobs.fetch_summary(spark, root).collect()
    per_site = {}
    for r in windows.collect():
        per_site.setdefault(r.source_site, [0, 0, 0])
        per_site[r.source_site][0] += r.ok
        per_site[r.source_site][1] += r.throttled
        per_site[r.source_site][2] += r.failed
    for r in health:
        if r.source_site in per_site:
            assert per_site[r.source_site] == [r.ok, r.throttled, r.failed]


def test_throttle_alerts_over_many_batches_with_late_and_repeated_rows(spark, data_dir, tmp_path):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "fetch_log")
    # The log is stored as a folder of part files with rows spread over them
    # regardless of seq, and a sample of rows repeated, so streaks are split
    # across micro-batches and completed by rows that arrive later.
    root = str(tmp_path / "root")
    spread = log.unionByName(log.sample(fraction=0.1, seed=3))
    spread.repartition(4, F.xxhash64("run_id", "seq")).write.parquet(f"{root}/fetch_log.parquet")
    sink = str(tmp_path / "s")
    alerts = jobs.throttle_alerts_stream(spark, root, str(tmp_path / "c"), sink)
    assert len([d for d in os.listdir(f"{sink}/alerts") if d.startswith("batch_id=")]) >= 4
    assert _rows(alerts) == _rows(crawl.throttle_alerts(crawl.throttle_streaks(log)))


#: Made-up rows of the tables that are read as streams.
MADE = {
    "fetch_log": lambda i: {"run_id": 1, "seq": i, "url": f"u{i}", "status": 429, "has_body": False, "logged_at": AT, "source_site": "listly"},
    "page_fetches": lambda i: {"url": f"u{i}", "source_site": "listly", "status": 200, "fetched_at": AT, "html": "<p>x</p>"},
    "frontier": lambda i: {"url": f"u{i}", "source_site": "listly", "body_type": "car", "discovered_at": AT},
    "listings": lambda i: {"url": f"u{i}", "source_site": "listly", "scrape_timestamp": AT},
}


@pytest.mark.parametrize("job, most, rows", [
    ("fetch_outcomes_windowed", 1, 1),
    ("page_store_stream_upsert", 1, 9),
    ("crawl_progress_stream", 2, 1),
    ("listings_stream_current", 1, 9),
    ("frontier_stream_merge", 1, 9),
    ("throttle_alerts_stream", 4, 1),
])
def test_batches_do_not_grow_with_the_files(spark, tmp_path, job, most, rows):
    for name, made in MADE.items():
        fields = TABLES[name].fieldNames()
        rows_made = [tuple(made(i).get(f) for f in fields) for i in range(9)]
        spark.createDataFrame(rows_made, TABLES[name]).repartitionByRange(9, "url").write.parquet(table_path(str(tmp_path), name))
    assert getattr(jobs, job)(spark, str(tmp_path), str(tmp_path / "c"), str(tmp_path / "s")).count() == rows
    assert 1 <= len([p for p in (tmp_path / "c").glob("**/commits/*") if p.name.isdigit()]) <= most

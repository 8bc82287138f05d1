"""Crawl and label-parsing jobs against their reference SQL."""

import os

import pytest

from lotwise.plans import crawl_jobs, label_jobs
from lotwise.plans import crawl_jobs_sql as sql
from compare import assert_same_rows

CASES = [
    ("merge_frontier", crawl_jobs.merge_frontier, sql.MERGE_FRONTIER),
    ("upsert_pages", crawl_jobs.upsert_pages, sql.UPSERT_PAGES),
    ("pending_urls", crawl_jobs.pending_urls, sql.PENDING_URLS),
    ("select_detail_pages", crawl_jobs.select_detail_pages, sql.SELECT_DETAIL_PAGES),
    ("fetch_summary", crawl_jobs.fetch_summary, sql.FETCH_SUMMARY),
    ("throttle_streaks", crawl_jobs.throttle_streaks, sql.THROTTLE_STREAKS),
    ("crawl_health_report", crawl_jobs.crawl_health_report, sql.CRAWL_HEALTH_REPORT),
    ("extract_listing_id", crawl_jobs.extract_listing_id, sql.EXTRACT_LISTING_ID),
    ("normalize_mileage", label_jobs.normalize_mileage, sql.NORMALIZE_MILEAGE),
    ("normalize_integers", label_jobs.normalize_integers, sql.NORMALIZE_INTEGERS),
    ("normalize_condition", label_jobs.normalize_condition, sql.NORMALIZE_CONDITION),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, reference):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, reference)

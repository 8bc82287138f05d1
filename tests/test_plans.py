"""Plan checks: Python runs only in the page and sitemap passes, windows are always partitioned,
and reports read only the columns they use."""

import os
import re

import pytest

from lotwise.operators.listings import group_rare, impute_group_median, union_sources
from lotwise.plans import crawl_jobs, label_jobs, listing_reports, valuation_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [listing_reports.mean_price_by_brand, listing_reports.price_by_year,
        listing_reports.data_quality_report, listing_reports.bounds_violations,
        valuation_jobs.baseline_value, label_jobs.resolve_fields, label_jobs.normalize_prices,
        crawl_jobs.crawl_health_report, crawl_jobs.extract_links, crawl_jobs.pending_urls]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_unpartitioned_window(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow\b", line) and "windowspecdefinition" in line:
            assert not re.search(r"\], \[\], \[", line), line


def test_reports_prune_listing_columns(spark, data_dir):
    plan = _plan(listing_reports.bounds_violations(spark, os.path.join(data_dir, "sf0.001")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    assert read is not None
    columns = {c.split("#")[0] for c in read.group(1).split(",")}
    assert columns == {"url", "scrape_timestamp", "views", "price_lkr", "year", "mileage_km"}


def test_union_sources_by_name(spark):
    a = spark.createDataFrame([("1", "A ")], "` Listing_ID ` string, BRAND string")
    b = spark.createDataFrame([("x", "2")], "brand string, listing_id string")
    rows = sorted(tuple(r) for r in union_sources(a, b).collect())
    assert rows == [("1", "A "), ("2", "x")]


def test_rare_models_are_grouped_without_shuffling_the_rows(spark):
    """However large the table, a few spellings of brand and model are a small table to look rows up in."""
    rows = spark.range(1_000_000).selectExpr("concat('url', id) AS url", "concat('b', id % 7) AS brand", "concat('m', id % 11) AS model")
    assert not re.search(r"\bExchange\b", _plan(group_rare(rows)))


def test_group_medians_are_filled_in_without_shuffling_the_rows(spark):
    """The medians are computed once, before the filled rows are read, and are a small table to look rows up in."""
    rows = spark.range(1_000_000).selectExpr("concat('url', id) AS url", "concat('b', id % 7) AS brand", "concat('m', id % 11) AS model",
                                             "int(id % 30) AS year", "id % 50 AS mileage_km", "id % 9 AS engine_cc")
    assert not re.search(r"\b(Exchange|Window)\b", _plan(impute_group_median(rows)))

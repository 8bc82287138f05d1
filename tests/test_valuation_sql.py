"""Valuation jobs against their reference SQL."""

import os

import pytest

from lotwise.plans import valuation_jobs as jobs
from lotwise.plans import valuation_jobs_sql as sql
from compare import assert_same_rows

CASES = [
    ("prepare_requests", jobs.prepare_requests, sql.PREPARE_REQUESTS),
    ("assign_bands", jobs.assign_bands, sql.ASSIGN_BANDS),
    ("adjust_value", jobs.adjust_value, sql.ADJUST_VALUE),
    ("fit_market_medians", jobs.fit_market_medians, sql.FIT_MARKET_MEDIANS),
    ("baseline_value", jobs.baseline_value, sql.BASELINE_VALUE),
    ("value_requests", jobs.value_requests, sql.VALUE_REQUESTS),
    ("underpriced_ads", jobs.underpriced_ads, sql.UNDERPRICED_ADS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, reference):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, reference)

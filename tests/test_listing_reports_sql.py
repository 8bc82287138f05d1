"""Listing jobs against their reference SQL, on the small and medium data."""

import os

import pytest

from lotwise.plans import listing_reports as jobs
from lotwise.plans import listing_reports_sql as sql
from compare import assert_same_rows

CASES = [
    ("current_listings", jobs.current_listings, sql.CURRENT_LISTINGS),
    ("dedup_listings", jobs.dedup_listings, sql.DEDUP_LISTINGS),
    ("filter_bounds", jobs.filter_bounds, sql.FILTER_BOUNDS),
    ("derive_features", jobs.derive_features, sql.DERIVE_FEATURES),
    ("normalize_drivetrain", jobs.normalize_drivetrain, sql.NORMALIZE_DRIVETRAIN),
    ("build_feature_table", jobs.build_feature_table, sql.BUILD_FEATURE_TABLE),
    ("mean_price_by_brand", jobs.mean_price_by_brand, sql.MEAN_PRICE_BY_BRAND),
    ("price_by_year", jobs.price_by_year, sql.PRICE_BY_YEAR),
    ("numeric_ranges", jobs.numeric_ranges, sql.NUMERIC_RANGES),
    ("value_counts", jobs.value_counts, sql.VALUE_COUNTS),
    ("distinct_counts", jobs.distinct_counts, sql.DISTINCT_COUNTS),
    ("warning_counts", jobs.warning_counts, sql.WARNING_COUNTS),
    ("bounds_violations", jobs.bounds_violations, sql.BOUNDS_VIOLATIONS),
    ("attrition_funnel", jobs.attrition_funnel, sql.ATTRITION_FUNNEL),
    ("data_quality_report", jobs.data_quality_report, sql.DATA_QUALITY_REPORT),
    ("seller_activity", jobs.seller_activity, sql.SELLER_ACTIVITY),
    ("price_changes", jobs.price_changes, sql.PRICE_CHANGES),
    ("group_rare", jobs.group_rare, sql.GROUP_RARE),
    ("impute_group_median", jobs.impute_group_median, sql.IMPUTE_GROUP_MEDIAN),
    ("impute_global_median", jobs.impute_global_median, sql.IMPUTE_GLOBAL_MEDIAN),
    ("normalize_text", jobs.normalize_text, sql.NORMALIZE_TEXT),
    ("flag_mileage", jobs.flag_mileage, sql.FLAG_MILEAGE),
    ("field_coverage", jobs.field_coverage, sql.FIELD_COVERAGE),
    ("missing_counts", jobs.missing_counts, sql.MISSING_COUNTS),
    ("reconcile_locations", jobs.reconcile_locations, sql.RECONCILE_LOCATIONS),
    ("price_missingness", jobs.price_missingness, sql.PRICE_MISSINGNESS),
    ("price_distribution", jobs.price_distribution, sql.PRICE_DISTRIBUTION),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, reference):
    root = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, root), root, reference)

"""Table-level listing jobs: each takes a session and a data root and returns a table.

These are the entry points a scheduler calls.  They read the stored tables
with declared schemas, run the operators, and write the snapshots the next
jobs read (feature table, current listings, CSV export).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import audit
from lotwise.operators import listings as ops
from lotwise.functions.text import collapse_ws, normalize_ws
from lotwise.schemas import FEATURES
from lotwise.session import input_fingerprint, kept, new_snapshot_path, path_exists, work_root
from lotwise.sources.tables import read_table, table_path, write_snapshot
from lotwise.sources import csv_io


def load_current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current listings, carrying only ``columns`` (all 28 when None)."""
    return ops.current_listings(read_table(spark, root, "listings"), columns)


# Bump when the cleaning rules change, so older published feature tables are not reused.
FEATURE_TABLE_VERSION = "features-1"


def _published_pointer(spark: SparkSession, root: str) -> str:
    fingerprint = input_fingerprint(spark, [table_path(root, "listings")], FEATURE_TABLE_VERSION)
    return f"{work_root(spark)}/lotwise/published/features-{fingerprint}"


def _publish_features(spark: SparkSession, root: str, distinct: Observation | None = None) -> str:
    """Build the feature table, write it as a new snapshot and point the published name at it."""
    features = ops.build_feature_table(load_current(spark, root, ops.FEATURE_INPUTS), distinct=distinct)
    path = write_snapshot(features, new_snapshot_path(spark, "features"))
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").text(
        _published_pointer(spark, root))
    return path


def load_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of ``root``'s listings, as last published for exactly these inputs.

    Jobs downstream of cleaning (audits, valuation, models) read the
    materialized table instead of re-running the cleaning chain; it is built
    and published when no table for the current input files exists.
    """
    pointer = _published_pointer(spark, root)
    path = spark.read.text(pointer).first()[0] if path_exists(spark, f"{pointer}/_SUCCESS") else None
    if path and path_exists(spark, path):
        return spark.read.schema(FEATURES).parquet(path)
    return spark.read.schema(FEATURES).parquet(_publish_features(spark, root))


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """Current row per ad url, written as a new snapshot and read back from it."""
    path = write_snapshot(load_current(spark, root), new_snapshot_path(spark, "current_listings"),
                          ["source_site"])
    return spark.read.parquet(path).select(*ops.LISTING_FIELDS)


def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    kept = ops.dedup_listings(load_current(spark, root, ["url", "source_site", *ops.DEDUP_KEY]))
    return kept.select("url", "source_site", *ops.DEDUP_KEY).select(
        "url", "source_site", "brand", "model", "year", "mileage_km", "price_lkr",
        "transmission", "fuel_type")


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_bounds(load_current(spark, root, ["source_site", "price_lkr", "year", "mileage_km"])).select(
        "url", "source_site", "price_lkr", "year", "mileage_km")


def normalize_drivetrain(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current(spark, root, ["transmission", "fuel_type"])
    return ops.normalize_drivetrain(cur).select("url", "transmission", "fuel_type")


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.derive_features(load_current(spark, root, ["year", "price_lkr", "mileage_km"])).select(
        "url", "vehicle_age", "log_price", "log_mileage")


def group_rare(spark: SparkSession, root: str) -> DataFrame:
    grouped = ops.group_rare(load_current(spark, root, ["brand", "model"]), suffix="_group")
    return grouped.select("url", "brand_group", "model_group")


def _grouped_current(spark, root):
    return ops.group_rare(load_current(spark, root, ["brand", "model", "year", "mileage_km", "engine_cc"]))


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    return ops.impute_group_median(_grouped_current(spark, root)).select(
        "url", "mileage_km", "engine_cc")


def impute_global_median(spark: SparkSession, root: str) -> DataFrame:
    filled = ops.impute_global_median(ops.impute_group_median(_grouped_current(spark, root)))
    return filled.select("url", "mileage_km", "engine_cc")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current(spark, root, ["title", "description", "location"])
    return cur.select("url", *[normalize_ws(c).alias(c) for c in ("title", "description", "location")])


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean current listings into the feature table; write it as CSV and as Parquet.

    The Parquet snapshot is what the model and valuation jobs read; the
    returned frame is read back from it, so later work does not recompute the
    cleaning chain.  The rows raw, after deduplication and final are written
    beside it.
    """
    distinct = Observation()
    table = _publish_features(spark, root, distinct)
    written = spark.read.schema(FEATURES).parquet(table)
    csv_io.write_csv(written, new_snapshot_path(spark, "features_csv"), list(written.columns))
    counts = [("raw", read_table(spark, root, "listings").count()), ("deduplicated", distinct.get["rows"]), ("final", written.count())]
    write_snapshot(spark.createDataFrame(counts, "stage string, n long"), table.rstrip("/") + "-rows")
    return written


def attrition_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each cleaning stage, all counted in one pass; later stages change values, not the number of rows."""
    merged, distinct = Observation(), Observation()
    final = ops.bounded_listings(load_current(spark, root, ["source_site", *ops.DEDUP_KEY]), merged, distinct).count()
    return audit.attrition_funnel(spark, [("raw", read_table(spark, root, "listings").count()), ("current", merged.get["rows"]),
                                          ("deduplicated", distinct.get["rows"]), ("final", final)])


def warning_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.warning_counts(load_current(spark, root, ["parse_warnings"]))


def bounds_violations(spark: SparkSession, root: str) -> DataFrame:
    return audit.bounds_violations(load_current(spark, root, ["price_lkr", "mileage_km", "year"]))


def numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    return audit.numeric_ranges(load_features(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.value_counts(load_features(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.distinct_counts(load_features(spark, root))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    before = kept(ops.features_before_imputation(load_current(spark, root, ops.FEATURE_INPUTS)))
    return audit.missing_counts(before, ops.imputed_features(before))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.field_coverage(load_current(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    cols = ["source_site", "price_lkr", "mileage_km", "year", *audit.QUALITY_FIELDS]
    return audit.data_quality_report(load_current(spark, root, cols))


def mean_price_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return audit.mean_price_by_brand(load_features(spark, root))


def price_distribution(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return audit.price_distribution(load_features(spark, root), bins)


def price_by_year(spark: SparkSession, root: str) -> DataFrame:
    return audit.price_by_year(load_features(spark, root))


def listing_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export current listings as the canonical CSV and read the export back."""
    path = new_snapshot_path(spark, "listings_csv")
    csv_io.write_csv(load_current(spark, root), path, ops.LISTING_FIELDS)
    back = csv_io.read_csv(spark, path, csv_io.LISTING_CSV, csv_io.REQUIRED_LISTING_COLUMNS)
    return back.select("url", "listing_id", "source_site", "title", "description", "price_lkr",
                       "year", "options", "parse_warnings")


def flag_mileage(spark: SparkSession, root: str, as_of_year: int = 2026) -> DataFrame:
    """Implausible-mileage flag of every current listing (flagged, never corrected)."""
    from lotwise.functions.parsing import mileage_flag
    cur = load_current(spark, root, ["mileage_km", "year", "condition"])
    return cur.select("url", mileage_flag(F.col("mileage_km"), F.col("year"), F.col("condition"),
                                          as_of_year).alias("mileage_flag"))


def seller_activity(spark: SparkSession, root: str) -> DataFrame:
    cols = ["source_site", "seller_hash", "is_dealer_guess", "price_lkr"]
    return audit.seller_activity(load_current(spark, root, cols))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return audit.price_changes(read_table(spark, root, "listings"))


def combine_site_exports(spark: SparkSession, exports: list[str]) -> DataFrame:
    """All rows of the sites' CSV exports as one listing table, with the rank of each row's site for later deduplication."""
    rows = ops.union_sources(*[csv_io.read_export(spark, path) for path in exports])
    return rows.select((ops.source_rank() + 1).alias("source_rank"), *ops.LISTING_FIELDS)


def reconcile_locations(spark: SparkSession, root: str) -> DataFrame:
    """Comparable towns and districts for the current ads of both sites."""
    return ops.reconcile_locations(load_current(spark, root, ["source_site", "location"]))


def price_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Whether current ads without a price are missing at random."""
    return audit.price_missingness(load_current(spark, root, ["source_site", "price_lkr", *audit.PRICE_CHARACTERISTICS]))

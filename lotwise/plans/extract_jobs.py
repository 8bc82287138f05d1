"""Extraction jobs: stored detail pages -> page facts -> canonical listings.

Every job starts from the current status-200 ad pages (``select_detail_pages``),
runs the DOM pass once over them, and derives its columns with Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import audit, crawl, pages
from lotwise.schemas import LISTING_FIELDS
from lotwise.session import new_snapshot_path
from lotwise.sources import csv_io
from lotwise.sources.tables import read_table, write_snapshot


def detail_pages(spark: SparkSession, root: str) -> DataFrame:
    store = crawl.upsert_pages(read_table(spark, root, "page_fetches"))
    return crawl.select_detail_pages(store, read_table(spark, root, "frontier", missing_ok=True))


def facts(spark: SparkSession, root: str, site: str | None = None) -> DataFrame:
    selected = detail_pages(spark, root)
    if site:
        selected = selected.where(F.col("source_site") == site)
    return pages.page_facts(selected).where("not failed")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_text(facts(spark, root))


def page_meta(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_meta(facts(spark, root))


def pairs_by_class(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_pairs(facts(spark, root, "motorbay"), "class_pairs")


def pairs_by_table(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_pairs(facts(spark, root, "motorbay"), "table_pairs")


def pairs_by_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_pairs(facts(spark, root, "motorbay"), "adjacent_pairs")


def pairs_by_sibling(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_pairs(facts(spark, root, "listly"), "sibling_pairs")


def pairs_by_parent(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_pairs(facts(spark, root, "listly"), "parent_pairs")


def pairs_by_regex(spark: SparkSession, root: str) -> DataFrame:
    return pages.pairs_by_regex(facts(spark, root))


def _listings(spark, root):
    return pages.extract_listings(facts(spark, root))


def extract_price_text(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "price_raw", "price_lkr", "is_negotiable")


def extract_sections(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "options", "description")


def extract_seller(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each page's seller once the name is dropped: its pseudonym and the dealer guess."""
    return _listings(spark, root).select("url", "source_site", "seller_hash", "is_dealer_guess")


def extract_posting(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "ad_date", "location")


def extract_engagement(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "views", "is_promoted")


def flag_dealers(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "is_dealer_guess")


def pseudonymize_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller pseudonyms; the name itself is dropped from the output."""
    return _listings(spark, root).select("url", "source_site", "seller_hash")


def collect_warnings(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("url", "source_site", "parse_warnings")


def extracted_label_bags(spark: SparkSession, root: str) -> DataFrame:
    """Label bags built from the stored pages, in the label-bag table's shape."""
    return pages.label_bags(facts(spark, root)).select("url", "source_site", "fetched_at", "pairs")


def export_listings(spark: SparkSession, root: str) -> DataFrame:
    """Extract listings from current detail pages, write them (Parquet and CSV), count warnings.

    The seller name is dropped before anything is written.  The warning
    counts, and the number of pages that could not be read, are written beside the export.
    """
    rejected = Observation("pages")
    read = pages.page_facts(detail_pages(spark, root)).observe(rejected, F.count_if("failed").alias("pages_rejected"))
    extracted = pages.extract_listings(read.where("not failed")).select(*LISTING_FIELDS)
    path = write_snapshot(extracted, new_snapshot_path(spark, "exported_listings"), ["source_site"])
    write_snapshot(spark.createDataFrame([(rejected.get["pages_rejected"],)], "pages_rejected long"), path.rstrip("/") + "-rejected")
    written = spark.read.parquet(path).select(*LISTING_FIELDS)
    csv_io.write_csv(written, path.rstrip("/") + "-csv", LISTING_FIELDS)
    write_snapshot(audit.warning_counts(written), path.rstrip("/") + "-warning-counts")
    return written

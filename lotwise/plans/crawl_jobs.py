"""Crawl jobs over the stored crawl tables: harvesting, merging, scheduling,
ingesting and auditing.  Each takes a session and a data root.

Merged tables (frontier, page store) are written as new snapshots under the
session's shared work folder; a job never overwrites a table it reads.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.stats import with_scalars
from lotwise.functions.urls import url_parts
from lotwise.operators import crawl
from lotwise.schemas import FRONTIER, PAGE_FETCHES
from lotwise.session import new_snapshot_path, work_root
from lotwise.sources import sitemaps as sm
from lotwise.sources.stored import StoredTable
from lotwise.sources.tables import read_table, write_snapshot


def _page_store(spark, root, html=True):
    """The current page of each url; empty before the first crawl."""
    return crawl.upsert_pages(read_table(spark, root, "page_fetches", missing_ok=True), html)


def flag_blocked_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl.flag_blocked_urls(read_table(spark, root, "index_pages"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return crawl.extract_links(read_table(spark, root, "index_pages"))


def trim_pagination(spark: SparkSession, root: str) -> DataFrame:
    kept = crawl.trim_pagination(read_table(spark, root, "index_pages"))
    return kept.select("crawl_id", "source_site", "category", "page", "body_hint")


def merge_frontier(spark: SparkSession, root: str) -> DataFrame:
    return crawl.merge_frontier(read_table(spark, root, "frontier", missing_ok=True))


def upsert_pages(spark: SparkSession, root: str) -> DataFrame:
    return _page_store(spark, root)


def pending_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl.pending_urls(read_table(spark, root, "frontier", missing_ok=True), _page_store(spark, root, html=False))


def select_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = crawl.select_detail_pages(_page_store(spark, root), read_table(spark, root, "frontier", missing_ok=True))
    return pages.select("url", "source_site", "body_type", "html")


def compact_pages(spark: SparkSession, root: str) -> DataFrame:
    return crawl.compact_pages(_page_store(spark, root))


def plan_fetch_batch(spark: SparkSession, root: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Next fetch batch, derived only from the stored frontier and page store."""
    return crawl.sample_fetch_batch(read_table(spark, root, "frontier", missing_ok=True), _page_store(spark, root, html=False), n, seed)


def ingest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Upsert fetch attempts, compact the html, write a new page-store snapshot.

    The snapshot is partitioned by site; a compaction report (pages changed,
    characters saved) is written beside it.
    """
    table = crawl.compact_pages(_page_store(spark, root), keep=("source_site", "status", "fetched_at"))
    snap = write_snapshot(table, new_snapshot_path(spark, "page_store"), ["source_site"])
    written = spark.read.parquet(snap)
    write_snapshot(crawl.compaction_report(written), snap.rstrip("/") + "-compaction-report")
    return written.select("url", "source_site", "status", "fetched_at", "html")


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    pending = pending_urls(spark, root)
    return crawl.fetch_summary(read_table(spark, root, "fetch_log"), pending)


def throttle_streaks(spark: SparkSession, root: str) -> DataFrame:
    return crawl.throttle_report(crawl.throttle_streaks(read_table(spark, root, "fetch_log")))


def crawl_health_report(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_health_report(crawl.throttle_streaks(read_table(spark, root, "fetch_log")))


def extract_listing_id(spark: SparkSession, root: str) -> DataFrame:
    """Site-local listing id of every frontier url, by its layout's rule."""
    urls = crawl.merge_frontier(read_table(spark, root, "frontier", missing_ok=True)).select("url", "source_site")
    path = url_parts(F.regexp_replace(F.col("url"), r"[?#].*$", ""))["path"]
    last_segment = F.regexp_extract(path, r"([^/]+)/*$", 1)
    digits = F.regexp_extract(path, r"([0-9]+)$", 1)
    motorbay = (F.when(digits != "", digits)
                .when(last_segment.contains("-"), F.substring_index(last_segment, "-", -1))
                .otherwise(last_segment))
    listing_id = F.when(F.col("source_site") == "motorbay", motorbay).otherwise(last_segment)
    return urls.select("url", "source_site", listing_id.alias("listing_id"))


def _kept_pages_and_links(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Result pages up to each category's end, and the ad links on them."""
    links = crawl.extract_links(pages)
    kept = crawl.trim_pagination(pages, links)
    return kept, links.join(kept, ["crawl_id", "page_url", "source_site"])


def _discoveries(links: DataFrame) -> DataFrame:
    """Links on kept pages as frontier rows."""
    return links.select(F.col("ad_url").alias("url"), "source_site", F.col("body_hint").alias("body_type"),
                        F.col("fetched_at").alias("discovered_at"))


def _listed_discoveries(locs: DataFrame) -> DataFrame:
    """Accepted URLs of sitemap files as frontier rows, once for each file."""
    accepted = locs.where("accepted").select("sitemap_url", "source_site", "fetched_at", "url").distinct()
    return accepted.select("url", "source_site", F.lit("").alias("body_type"), F.col("fetched_at").alias("discovered_at"))


def harvest_index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Trim pages, extract their ad links, merge them into a new frontier snapshot, report per page."""
    kept, on_kept = _kept_pages_and_links(read_table(spark, root, "index_pages"))
    frontier = read_table(spark, root, "frontier", missing_ok=True)
    known = frontier.select("url").distinct()  # an url belongs to one site

    first_seen = (on_kept.groupBy("crawl_id", "source_site", "ad_url")
                  .agg(F.min(F.struct("category", "page")).alias("_first")))
    new = first_seen.join(known, first_seen.ad_url == known.url, "left_anti")
    new_per_page = (new.groupBy("crawl_id", new.source_site, F.col("_first.category").alias("category"),
                                F.col("_first.page").alias("page"))
                    .agg(F.count(F.lit(1)).alias("links_new")))
    found = on_kept.groupBy("crawl_id", "source_site", "category", "page").agg(
        F.count_distinct("ad_url").alias("links_found"))

    merged = crawl.merge_frontier(frontier.unionByName(_discoveries(on_kept)))
    snap = write_snapshot(merged, new_snapshot_path(spark, "frontier"))
    size = spark.read.parquet(snap).agg(F.count(F.lit(1)).alias("frontier_size"))

    report = with_scalars(kept.select("crawl_id", "source_site", "category", "page")
                          .join(found, ["crawl_id", "source_site", "category", "page"], "left")
                          .join(new_per_page, ["crawl_id", "source_site", "category", "page"], "left"), size)
    return report.select("crawl_id", "source_site", "category", "page",
                         F.coalesce("links_found", F.lit(0)).cast("bigint").alias("links_found"),
                         F.coalesce("links_new", F.lit(0)).cast("bigint").alias("links_new"),
                         F.col("frontier_size").cast("bigint"))


def scan_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Allowed ad URLs of all well-formed sitemap files; the skipped files are written beside the snapshots."""
    parsed = sm.parse_sitemaps(read_table(spark, root, "sitemaps")).checkpoint(eager=True)
    write_snapshot(sm.skipped_files(parsed), new_snapshot_path(spark, "skipped_sitemaps"))
    return sm.listed_urls(parsed)


def harvest_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Parse sitemap files, merge their allowed ad URLs into a new frontier snapshot, report per file.

    Parsing runs once (checkpointed); malformed files are counted, never fatal.
    """
    parsed = sm.parse_sitemaps(read_table(spark, root, "sitemaps")).checkpoint(eager=True)
    locs = sm.sitemap_locs(parsed)
    accepted = locs.where("accepted").select("sitemap_url", "source_site", "fetched_at", "url").distinct()
    frontier = read_table(spark, root, "frontier", missing_ok=True)
    known = frontier.select("url").distinct()

    first_file = (accepted.groupBy("url").agg(F.min(F.struct("fetched_at", "sitemap_url")).alias("_f"))
                  .join(known, "url", "left_anti"))
    new_per_file = first_file.groupBy(F.col("_f.sitemap_url").alias("sitemap_url")).agg(
        F.count(F.lit(1)).alias("new_urls"))
    ads_per_file = accepted.groupBy("sitemap_url").agg(F.count(F.lit(1)).alias("ad_urls"))

    write_snapshot(crawl.merge_frontier(frontier.unionByName(_listed_discoveries(locs))),
                   new_snapshot_path(spark, "frontier"))

    report = (parsed.select("sitemap_url", "parse_ok",
                            F.when(F.col("parse_ok"), F.size("locs")).otherwise(0).cast("bigint").alias("locs"))
              .join(ads_per_file, "sitemap_url", "left").join(new_per_file, "sitemap_url", "left"))
    return report.select("sitemap_url", "parse_ok", "locs",
                         F.coalesce("ad_urls", F.lit(0)).cast("bigint").alias("ad_urls"),
                         F.coalesce("new_urls", F.lit(0)).cast("bigint").alias("new_urls"))


def stored_frontier(spark: SparkSession, folder: str) -> StoredTable:
    """The lasting frontier under ``folder``: the first discovery of every url."""
    return StoredTable(spark, f"{folder}/frontier", FRONTIER, crawl.merge_frontier)


def stored_pages(spark: SparkSession, folder: str) -> StoredTable:
    """The lasting page store under ``folder``: the latest fetch of every url."""
    return StoredTable(spark, f"{folder}/pages", PAGE_FETCHES, crawl.upsert_pages)


def current_statuses(pages: StoredTable) -> DataFrame:
    """Every stored page without its html, which is not read."""
    return pages.read(["url", "source_site", "status", "fetched_at"], lambda rows: crawl.upsert_pages(rows, html=False))


def refresh_crawl_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take what a crawl brought into the lasting frontier and page store, and list what is still to be fetched.

    Discoveries come from category pages and sitemaps, pages from fetch
    attempts; tables that ``root`` lacks count as empty.  The state lies in
    ``folder`` (by default one for each ``root``, in the shared work folder) and
    is created by the first run.  Runs may bring their input in any order,
    and input that comes again changes nothing.  Sitemap files that can't be
    read are listed in a table beside the state and skipped.
    """
    folder = folder or f"{work_root(spark)}/lotwise/crawl-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    _, links = _kept_pages_and_links(read_table(spark, root, "index_pages", missing_ok=True))
    parsed = sm.parse_sitemaps(read_table(spark, root, "sitemaps", missing_ok=True)).checkpoint(eager=True)
    write_snapshot(sm.skipped_files(parsed), f"{folder}/skipped-sitemaps/{uuid.uuid4().hex}")
    frontier, pages = stored_frontier(spark, folder), stored_pages(spark, folder)
    frontier.add(_discoveries(links).unionByName(_listed_discoveries(sm.sitemap_locs(parsed))))
    pages.add(read_table(spark, root, "page_fetches", missing_ok=True))
    return crawl.with_last_status(frontier.read(), current_statuses(pages)).select(
        "url", "source_site", "body_type", "discovered_at", "last_status", "pending")

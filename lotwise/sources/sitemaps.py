"""Sitemap files stored as binary content: gunzip (by magic bytes) and XML parse.

Decompression and XML parsing need Python (Spark SQL has neither for a binary
column), so they run in one Arrow-batched ``mapInArrow`` pass that emits one row
per file with its parse status and its ``loc`` texts; everything after that is
Spark expressions.  Each file is handled by the task that holds it, and files
are never gathered on the driver.
"""

from __future__ import annotations

import gzip
import zlib
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.urls import is_ad_url
from lotwise.session import ship_by_value

GZIP_MAGIC = b"\x1f\x8b"

PARSED_SCHEMA = ("sitemap_url string, source_site string, fetched_at timestamp_ntz, "
                 "parse_ok boolean, locs array<string>")


def parse_sitemap(content: bytes | None) -> tuple[bool, list[str]]:
    """(well-formed, loc texts) of one sitemap file; gzip is detected by its magic bytes."""
    if content is None:
        return False, []
    try:
        data = gzip.decompress(content) if content[:2] == GZIP_MAGIC else content
        root = ET.fromstring(data)
    except (OSError, EOFError, zlib.error, ET.ParseError, LookupError, ValueError):
        return False, []
    locs = [el.text or "" for el in root.iter() if el.tag == "loc" or el.tag.endswith("}loc")]
    return True, locs


def _parse_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        oks, locs = [], []
        for content in cols["content"]:
            ok, found = parse_sitemap(content)
            oks.append(ok)
            locs.append(found)
        yield pa.RecordBatch.from_pydict({
            "sitemap_url": cols["sitemap_url"], "source_site": cols["source_site"],
            "fetched_at": batch.column("fetched_at"), "parse_ok": oks, "locs": locs,
        }, schema=pa.schema([("sitemap_url", pa.string()), ("source_site", pa.string()),
                             ("fetched_at", batch.schema.field("fetched_at").type),
                             ("parse_ok", pa.bool_()), ("locs", pa.list_(pa.string()))]))


def parse_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """One row per sitemap file: parse status and the raw ``loc`` texts."""
    import sys
    ship_by_value(sys.modules[__name__])
    return sitemaps.select("sitemap_url", "source_site", "fetched_at", "content") \
                   .mapInArrow(_parse_batches, PARSED_SCHEMA)


def sitemap_locs(parsed: DataFrame) -> DataFrame:
    """One row per loc of a well-formed file, trimmed, with whether it is an allowed ad URL."""
    locs = (parsed.where("parse_ok")
            .select("sitemap_url", "source_site", "fetched_at", F.explode("locs").alias("loc"))
            .withColumn("url", F.regexp_replace(F.col("loc"), r"(?U)^\s+|\s+$", "")))
    return locs.withColumn("accepted", is_ad_url(F.col("url"), F.lit("listly")))


def scan_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """Distinct allowed ad URLs listed by the well-formed sitemap files; hint is ""."""
    return listed_urls(parse_sitemaps(sitemaps))


def listed_urls(parsed: DataFrame) -> DataFrame:
    """Distinct allowed ad URLs of parsed sitemap files."""
    return (sitemap_locs(parsed).where("accepted").groupBy("url").agg(F.min("source_site").alias("source_site"))
            .select("url", "source_site", F.lit("").alias("body_type")))


def skipped_files(parsed: DataFrame) -> DataFrame:
    """The files that are not well-formed XML (reported, never fatal)."""
    return parsed.where(~F.col("parse_ok")).select("sitemap_url", "source_site", "fetched_at")

"""Audit and report tables over listings and the feature table.

Each report is one aggregate pass (partial aggregation map-side), unpivoted
with ``stack`` where the result is one row per column or per check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.stats import exact_median, join_on_keys, with_scalars
from lotwise.functions.text import is_blank, normalize_ws
from lotwise.operators.listings import MAX_MILEAGE, PRICE_BOUNDS, YEAR_BOUNDS
from lotwise.schemas import LISTING, LISTING_FIELDS
from lotwise.session import kept

FEATURE_NUMERIC = ["year", "vehicle_age", "mileage_km", "log_mileage", "engine_cc",
                   "price_lkr", "log_price"]
FEATURE_CATEGORICAL = ["source_site", "brand", "model", "transmission", "fuel_type", "location"]
FEATURE_ALL = ["source_site", "brand", "model", "year", "vehicle_age", "mileage_km",
               "log_mileage", "transmission", "fuel_type", "engine_cc", "location",
               "price_lkr", "log_price"]


def _stack(names: list[str], value_type: str, prefix: str = "") -> str:
    """``stack`` expression turning columns ``prefix+name`` into (name, value) rows."""
    parts = ", ".join(f"'{n}', CAST(`{prefix}{n}` AS {value_type})" for n in names)
    return f"stack({len(names)}, {parts})"


def warning_counts(current: DataFrame) -> DataFrame:
    """How many times each parse warning occurs; a warning repeated in a row counts twice."""
    return (current.select(F.explode("parse_warnings").alias("warning"))
            .where(F.col("warning").isNotNull())
            .groupBy("warning").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "warning"))


def _violation_counts(price=PRICE_BOUNDS, year=YEAR_BOUNDS, max_mileage=MAX_MILEAGE):
    return [
        F.count_if(F.col("price_lkr") < price[0]).alias("price_low"),
        F.count_if(F.col("price_lkr") > price[1]).alias("price_high"),
        F.count_if(F.col("mileage_km") > max_mileage).alias("mileage_high"),
        F.count_if((F.col("year") < year[0]) | (F.col("year") > year[1])).alias("year_out"),
    ]


def bounds_violations(df: DataFrame, **bounds) -> DataFrame:
    """Total rows and rows breaking each cleaning bound; nulls break nothing."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *_violation_counts(**bounds))


def numeric_ranges(features: DataFrame, cols=FEATURE_NUMERIC) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"),
                 F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    parts = ", ".join(f"'{c}', `min_{c}`, `max_{c}`" for c in cols)
    return (features.agg(*aggs)
            .selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, min_value, max_value)"))


def value_counts(features: DataFrame, cols=FEATURE_CATEGORICAL) -> DataFrame:
    """Frequency of each exact value per categorical column; nulls are not counted."""
    return (features.selectExpr(f"{_stack(cols, 'STRING')} AS (column_name, value)")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", F.desc("n"), "value"))


def distinct_counts(features: DataFrame, cols=FEATURE_CATEGORICAL) -> DataFrame:
    aggs = [F.count_distinct(F.col(c)).alias(c) for c in cols]
    return (features.agg(*aggs)
            .selectExpr(f"{_stack(cols, 'BIGINT')} AS (column_name, n_distinct)"))


def null_counts(df: DataFrame, cols: list[str], stage: str) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    return (df.agg(*aggs)
            .selectExpr(f"'{stage}' AS stage", f"{_stack(cols, 'BIGINT')} AS (column_name, n_null)"))


def missing_counts(before: DataFrame, after: DataFrame, cols=FEATURE_ALL) -> DataFrame:
    """Nulls per feature column before and after imputation."""
    return null_counts(before, cols, "before").unionByName(null_counts(after, cols, "after"))


# Fields a layout may legitimately leave empty.
OPTIONAL_FIELDS = {"listly": ["options", "description", "trim", "parse_warnings"]}


def field_coverage(current: DataFrame, optional: dict[str, list[str]] = OPTIONAL_FIELDS) -> DataFrame:
    """Per site and canonical field: rows, rows missing the field, and whether it is optional.

    Missing is null, the empty string, or an empty list; white-space-only text
    counts as present.
    """
    def missing(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return c.isNull() | (c == "")
        if isinstance(field.dataType, T.ArrayType):
            return c.isNull() | (F.size(c) == 0)
        return c.isNull()

    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing(f)).alias(f"m_{f.name}") for f in LISTING.fields]
    per_site = current.groupBy("source_site").agg(*aggs)
    long = per_site.selectExpr("source_site", "_rows AS rows",
                               f"{_stack(LISTING_FIELDS, 'BIGINT', 'm_')} AS (field, missing)")
    flag = F.lit(False)
    for site, fields in optional.items():
        flag = flag | ((F.col("source_site") == site) & F.col("field").isin(fields))
    return long.withColumn("optional", flag).select("source_site", "field", "rows", "missing", "optional")


QUALITY_FIELDS = ["brand", "model", "year", "price_lkr", "mileage_km", "fuel_type",
                  "transmission", "engine_cc", "location", "seller_hash"]


def data_quality_report(current: DataFrame, **bounds) -> DataFrame:
    """One row per (check, site): row count, bound violations and missing fields."""
    text = {f.name for f in LISTING.fields if isinstance(f.dataType, T.StringType)}
    missing = [F.count_if(is_blank(F.col(c)) if c in text else F.col(c).isNull()).alias(f"missing_{c}")
               for c in QUALITY_FIELDS]
    checks = (["rows", "price_low", "price_high", "mileage_high", "year_out"]
              + [f"missing_{c}" for c in QUALITY_FIELDS])
    per_site = current.groupBy("source_site").agg(F.count(F.lit(1)).alias("rows"),
                                                  *_violation_counts(**bounds), *missing)
    return per_site.selectExpr("source_site", f"{_stack(checks, 'BIGINT')} AS (check, n)") \
                   .select("check", "source_site", "n")


def attrition_funnel(spark: SparkSession, stages: list[tuple[str, int]]) -> DataFrame:
    """Rows per cleaning stage, rows lost against the previous stage, retention in percent."""
    counted = spark.range(1).select(*[F.lit(n).cast("bigint").alias(f"n{i}") for i, (_, n) in enumerate(stages)])
    rows = []
    for i, (name, _) in enumerate(stages):
        lost = "0" if i == 0 else f"n{i - 1} - n{i}"
        pct = f"bround(n{i} * 100.0D / nullif(n0, 0), 2)"
        rows.append(f"'{name}', n{i}, CAST({lost} AS BIGINT), CAST({pct} AS DOUBLE)")
    return counted.selectExpr(f"stack({len(stages)}, {', '.join(rows)}) AS (stage, rows, lost, retention_pct)")


def mean_price_by_brand(features: DataFrame) -> DataFrame:
    return (features.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("price_lkr").cast("double")).alias("mean_price"))
            .orderBy(F.desc("mean_price"), "brand"))


def price_by_year(features: DataFrame) -> DataFrame:
    """Count, min, exact median and max price per (year, brand)."""
    basic = features.groupBy("year", "brand").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_lkr").alias("min_price"),
        F.max("price_lkr").alias("max_price"))
    med = exact_median(features, ["year", "brand"], "price_lkr", "median_price")
    return join_on_keys(basic, med, ["year", "brand"]).select(
        "year", "brand", "n", "min_price", "median_price", "max_price")


def price_distribution(features: DataFrame, bins: int = 30, col: str = "price_lkr") -> DataFrame:
    """Histogram bins of ``col`` with a Gaussian kernel density at each bin centre.

    Bandwidth h = s * N^(-1/5) with s the sample standard deviation; the density
    is null if all prices are equal.  Prices
    are first reduced to (price, count) pairs; each pair then contributes to a
    fixed number of bin centres, so the work is O(distinct prices x bins) and
    no pairing of rows with rows ever happens.
    """
    spark = features.sparkSession
    values = features.select(F.col(col).cast("double").alias("p")).where(F.col("p").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n_total"), F.min("p").alias("lo"), F.max("p").alias("hi"),
                       F.stddev_samp("p").alias("s"))
    stats = stats.withColumns({
        "width": (F.col("hi") - F.col("lo")) / bins,
        "h": F.col("s") * F.pow(F.col("n_total").cast("double"), F.lit(-0.2)),
    })
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    shaped = with_scalars(grid, stats.select("lo", "width")).withColumns({
        "lower": F.col("lo") + (F.col("bin") - 1) * F.col("width"),
    }).withColumn("upper", F.col("lower") + F.col("width"))

    distinct = values.groupBy("p").agg(F.count(F.lit(1)).alias("c"))
    with_stats = with_scalars(distinct, stats.select("lo", "width", "n_total", "h"))
    bin_of = F.when(F.col("width") > 0,
                    F.least(F.floor((F.col("p") - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
                    ).otherwise(F.lit(1)).cast("int")
    counts = with_stats.groupBy(bin_of.alias("bin")).agg(F.sum("c").alias("n"))

    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    centre = lambda i: F.col("lo") + (i.cast("double") - 0.5) * F.col("width")
    kernel = F.transform(F.sequence(F.lit(1), F.lit(bins)), lambda i: F.struct(
        i.alias("bin"),
        (F.col("c") * inv_sqrt_2pi * F.exp(-0.5 * F.pow(F.try_divide(centre(i) - F.col("p"), F.col("h")), 2))
         ).alias("k")))
    dens = (with_stats.select(F.explode(kernel).alias("t"), "n_total", "h")
            .groupBy(F.col("t.bin").alias("bin"))
            .agg(F.try_divide(F.sum("t.k"), F.first("n_total") * F.first("h")).alias("density")))
    out = join_on_keys(join_on_keys(shaped, counts, ["bin"]), dens, ["bin"])
    return out.select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "density").orderBy("bin")


def seller_activity(current: DataFrame) -> DataFrame:
    """Per site and seller pseudonym: listings, share of the site, dealer-flag share, price spread.

    A single dealer may hold a large share of a site; the exact median takes
    only that seller's distinct prices into its window, never its rows.
    """
    sellers = current.where(F.col("seller_hash").isNotNull() & (F.col("seller_hash") != ""))
    per = sellers.groupBy("source_site", "seller_hash").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("is_dealer_guess").cast("double")).alias("dealer_share"),
        F.min("price_lkr").alias("min_price"), F.max("price_lkr").alias("max_price"))
    site_rows = current.groupBy("source_site").agg(F.count(F.lit(1)).alias("_site_rows"))
    med = exact_median(sellers, ["source_site", "seller_hash"], "price_lkr", "median_price")
    out = join_on_keys(per.join(F.broadcast(site_rows), "source_site"), med, ["source_site", "seller_hash"])
    return out.select("source_site", "seller_hash", "listings",
                      (F.col("listings") / F.col("_site_rows")).alias("share_of_site"),
                      "dealer_share", "min_price", "median_price", "max_price")


def price_changes(listings: DataFrame) -> DataFrame:
    """Per ad url over all exports: first and latest price and the change between them.

    First is the earliest scrape; latest follows the current-row order (latest
    scrape, then more views, then higher price).  Both are struct min / max
    aggregates, combined map-side.
    """
    first = F.min(F.struct("scrape_timestamp", F.col("price_lkr").isNull().alias("_np"),
                           "price_lkr")).alias("_first")
    latest = F.max(F.struct("scrape_timestamp", "views", "price_lkr")).alias("_latest")
    per = listings.groupBy("url").agg(F.min("source_site").alias("source_site"),
                                      F.count(F.lit(1)).alias("exports"), first, latest)
    return per.select("url", "source_site", "exports",
                      F.col("_first.price_lkr").alias("first_price"),
                      F.col("_latest.price_lkr").alias("latest_price"),
                      (F.col("_latest.price_lkr") - F.col("_first.price_lkr")).alias("price_change"))


PRICE_CHARACTERISTICS = ["brand", "model", "year", "condition", "fuel_type", "transmission", "is_dealer_guess"]


def price_missingness(ads: DataFrame, characteristics: list[str] = PRICE_CHARACTERISTICS) -> DataFrame:
    """Whether ads without a price gather at some values of a characteristic: a chi-square test for each site and characteristic.

    Missing and empty values count as one value.  All characteristics are
    counted in one pass over the ads; the rest works on the counts.
    """
    text = lambda c: F.lower(normalize_ws(F.col(c).cast("string")))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("characteristic"), text(c).alias("value")) for c in characteristics]))
    counts = kept(ads.select("source_site", F.col("price_lkr").isNull().alias("_unpriced"), each)
              .groupBy("source_site", "characteristic", "value").agg(F.count("*").alias("ads"), F.count_if("_unpriced").alias("unpriced")))
    test = ["source_site", "characteristic"]
    shares = counts.groupBy(*test).agg((F.sum("unpriced") / F.sum("ads")).alias("_share"), (F.count("*") - 1).alias("degrees"))
    expected = counts.join(shares, test).withColumn("expected", F.col("ads") * F.col("_share"))
    spread = F.col("ads") * F.col("_share") * (1 - F.col("_share"))
    sums = expected.groupBy(*test).agg(F.sum(F.when(spread > 0, (F.col("unpriced") - F.col("expected"))**2 / spread)).alias("chi_square"))
    return expected.join(sums, test).select(*test, "value", "ads", "unpriced", "expected", "chi_square", "degrees")

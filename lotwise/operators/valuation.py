"""Batch valuation of vehicles against market medians of the feature table.

Market medians of log price are kept per brand, per age band and per mileage
band, each with a centre (the median of its band medians).  A vehicle's value
is the brand median plus the offsets of its age and mileage bands from their
centres, plus fixed adjustments.  Any number of requests is valued in one job:
the median tables are fitted once and joined to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.stats import approx_median, exact_median, with_scalars

AS_OF_YEAR = 2026

# Age bands: left-open, right-closed edges with one label per interval.
AGE_EDGES = [-1, 3, 8, 15, 25, 100]
AGE_LABELS = ["new", "young", "mid", "old", "very_old"]
# Mileage bands (km), same convention.
MILEAGE_EDGES = [-1, 50_000, 100_000, 250_000, 500_000, 1_000_000, 10_000_000]
MILEAGE_LABELS = ["low", "med1", "med2", "med3", "med4", "high"]

# Values given to missing request fields.
REQUEST_DEFAULTS = {
    "brand": "OTHER", "year": 2020, "mileage_km": 0, "engine_cc": 1500,
    "fuel_type": "Petrol", "transmission": "Automatic", "source_site": "listly",
    "location": "Other",
}
# Accepted form ranges, inclusive.
FORM_RANGES = {"year": (1980, 2026), "engine_cc": (600, 6000), "mileage_km": (0, 600_000)}


def band(col, edges=AGE_EDGES, labels=AGE_LABELS) -> Column:
    """Label of the (edges[i], edges[i+1]] interval holding ``col``; null outside all of them."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((c > lo) & (c <= hi), F.lit(label)).otherwise(out)
    return out


def prepare_requests(requests: DataFrame, as_of_year: int = AS_OF_YEAR,
                     defaults: dict = REQUEST_DEFAULTS, ranges: dict = FORM_RANGES) -> DataFrame:
    """Defaults for missing fields, case folding, vehicle age and an out-of-range flag."""
    d = defaults
    filled = requests.select(
        "request_id",
        F.upper(F.coalesce(F.col("brand"), F.lit(d["brand"]))).alias("brand"),
        F.coalesce(F.col("year"), F.lit(d["year"])).cast("int").alias("year"),
        F.coalesce(F.col("mileage_km"), F.lit(d["mileage_km"])).cast("double").alias("mileage_km"),
        F.coalesce(F.col("engine_cc"), F.lit(d["engine_cc"])).cast("double").alias("engine_cc"),
        F.lower(F.coalesce(F.col("fuel_type"), F.lit(d["fuel_type"]))).alias("fuel_type"),
        F.lower(F.coalesce(F.col("transmission"), F.lit(d["transmission"]))).alias("transmission"),
        F.lower(F.coalesce(F.col("source_site"), F.lit(d["source_site"]))).alias("source_site"),
        F.upper(F.coalesce(F.col("location"), F.lit(d["location"]))).alias("location"),
    )
    outside = F.lit(False)
    for col, (lo, hi) in ranges.items():
        outside = outside | ~F.col(col).between(lo, hi)
    return filled.select(
        "request_id", "brand", "year",
        F.greatest(F.lit(0), F.lit(as_of_year) - F.col("year")).cast("int").alias("vehicle_age"),
        "mileage_km", "engine_cc", "fuel_type", "transmission", "source_site", "location",
        outside.alias("out_of_range"))


def assign_bands(prepared: DataFrame) -> DataFrame:
    return prepared.select("request_id",
                           band("vehicle_age", AGE_EDGES, AGE_LABELS).alias("age_band"),
                           band("mileage_km", MILEAGE_EDGES, MILEAGE_LABELS).alias("mileage_band"))


def _market_long(features: DataFrame) -> DataFrame:
    """One row per (feature row, dimension) with its band; rows outside every band dropped."""
    brand = F.coalesce(F.upper(F.col("brand")), F.lit("OTHER"))
    return (features.select(
                F.col("log_price"),
                F.inline(F.array(
                    F.struct(F.lit("brand").alias("dimension"), brand.alias("band")),
                    F.struct(F.lit("age").alias("dimension"),
                             band("vehicle_age", AGE_EDGES, AGE_LABELS).alias("band")),
                    F.struct(F.lit("mileage").alias("dimension"),
                             band("mileage_km", MILEAGE_EDGES, MILEAGE_LABELS).alias("band")))))
            .where(F.col("band").isNotNull()))


def fit_market_medians(features: DataFrame, approximate: bool = False,
                       relative_error: float = 0.001) -> DataFrame:
    """Median log price per (dimension, band), plus a ``*`` centre row per dimension.

    ``approximate`` swaps the exact median for a bounded-rank-error sketch per
    band, for inputs whose bands hold too many distinct prices to rank.
    """
    long = _market_long(features)
    counts = long.groupBy("dimension", "band").agg(F.count(F.lit(1)).alias("rows"))
    if approximate:
        med = approx_median(long, ["dimension", "band"], "log_price", "median_log", relative_error)
    else:
        med = exact_median(long, ["dimension", "band"], "log_price", "median_log")
    bands = med.join(counts, ["dimension", "band"]).select("dimension", "band", "median_log", "rows")
    centres = bands.groupBy("dimension").agg(
        F.lit("*").alias("band"), F.median("median_log").alias("median_log"),
        F.sum("rows").cast("bigint").alias("rows"))
    return bands.unionByName(centres)


def with_baseline(prepared: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``baseline_log``: brand median (else the brand centre) + age-band offset + mileage-band offset.

    The age and mileage tables hold at most one row per fixed band plus the
    centre, so they are broadcast.  The brand table grows with the number of
    brands; adaptive execution broadcasts it when it is small at run time and
    shuffles otherwise.
    """
    def table(dim):
        return medians.where(F.col("dimension") == dim).select("band", "median_log")

    centre = (medians.where(F.col("band") == "*")
              .groupBy().pivot("dimension", ["brand", "age", "mileage"]).agg(F.first("median_log")))
    centre = centre.select(*[F.col(c).alias(f"centre_{c}") for c in ["brand", "age", "mileage"]])
    brand_tab = table("brand").withColumnRenamed("band", "brand").withColumnRenamed("median_log", "brand_med")
    age_tab = F.broadcast(table("age").select(F.col("band").alias("age_band"), F.col("median_log").alias("age_med")))
    mil_tab = F.broadcast(table("mileage").select(F.col("band").alias("mileage_band"),
                                                  F.col("median_log").alias("mileage_med")))
    banded = prepared.withColumns({"age_band": band("vehicle_age", AGE_EDGES, AGE_LABELS),
                                   "mileage_band": band("mileage_km", MILEAGE_EDGES, MILEAGE_LABELS)})
    joined = with_scalars(banded.join(brand_tab, "brand", "left")
                          .join(age_tab, "age_band", "left")
                          .join(mil_tab, "mileage_band", "left"), centre)
    base = (F.coalesce(F.col("brand_med"), F.col("centre_brand"))
            + F.coalesce(F.col("age_med") - F.col("centre_age"), F.lit(0.0))
            + F.coalesce(F.col("mileage_med") - F.col("centre_mileage"), F.lit(0.0)))
    return joined.select(*prepared.columns, base.alias("baseline_log"))


def baseline_value(prepared: DataFrame, medians: DataFrame) -> DataFrame:
    return with_baseline(prepared, medians).select("request_id", "baseline_log")


# Fixed log-price adjustments: (condition on a prepared request, amount).
def adjustment_rules() -> list[tuple[Column, float]]:
    return [
        (F.col("fuel_type").isin("hybrid", "electric"), 0.08),
        (F.col("transmission") == "automatic", 0.03),
        (F.lower(F.col("location")).contains("colombo") | F.lower(F.col("location")).contains("gampaha"), 0.04),
        (F.col("source_site").isin("motorbay", "motorbay.com"), 0.01),
        (F.col("engine_cc") >= 2500, 0.03),
        (F.col("mileage_km") > 100_000, -0.04),
        (F.col("year") >= 2024, 0.06),
        (F.col("vehicle_age") <= 2, 0.10),
    ]


def adjustment(rules=None) -> Column:
    """Sum of the adjustments that apply to a prepared request."""
    total = F.lit(0.0)
    for cond, amount in rules or adjustment_rules():
        total = total + F.when(cond, F.lit(amount)).otherwise(F.lit(0.0))
    return total


def adjust_value(prepared: DataFrame, rules=None) -> DataFrame:
    return prepared.select("request_id", adjustment(rules).alias("adjustment"))


def value_requests(requests: DataFrame, features: DataFrame, deflator: float = 1.0,
                   as_of_year: int = AS_OF_YEAR, medians: DataFrame | None = None) -> DataFrame:
    """Value every request: baseline from market medians plus adjustments, in rupees."""
    prepared = prepare_requests(requests, as_of_year)
    medians = medians if medians is not None else fit_market_medians(features)
    out = with_baseline(prepared, medians).withColumn("log_value", F.col("baseline_log") + adjustment())
    return out.select("request_id", "out_of_range", "log_value",
                      (F.expm1("log_value") / F.lit(float(deflator))).alias("value_lkr"))


def underpriced_ads(features: DataFrame, medians: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Ads of the feature table that ask less than their market value, with the discount in percent of that value."""
    # The ad itself serves as the request's id, so that it need not be joined to its value again.
    requests = features.withColumn("request_id", F.struct("url", "brand", "model", "price_lkr"))
    valued = value_requests(requests, features, as_of_year=as_of_year, medians=medians).select("request_id.*", "value_lkr")
    return valued.where(F.col("price_lkr") < F.col("value_lkr")).withColumn(
        "discount_pct", (F.col("value_lkr") - F.col("price_lkr")) / F.col("value_lkr") * 100)

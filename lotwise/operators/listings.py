"""Cleaning jobs over canonical listings: current rows, duplicates, bounds,
vocabularies, derived features, rare-category folding and imputation.

The order of ``build_feature_table`` is fixed because it changes results:
duplicates are removed on the raw spellings, before vocabulary mapping and case
folding, and ``log_mileage`` is taken before mileage gaps are filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lotwise.functions.stats import exact_median, join_on_keys
from lotwise.functions.text import empty_to_null, normalize_ws, strip_ws, title_case, vocabulary_lookup
from lotwise.functions.vocab import FUEL_MAP, SOURCE_ORDER, TRANSMISSION_MAP
from lotwise.schemas import LISTING_FIELDS
from lotwise.session import kept
from lotwise.sources.tables import written

DEDUP_KEY = ["brand", "model", "year", "mileage_km", "price_lkr", "transmission", "fuel_type"]
TEXT_KEYS = ["brand", "model", "transmission", "fuel_type"]
PRICE_BOUNDS = (50_000, 200_000_000)
YEAR_BOUNDS = (1950, 2026)
MAX_MILEAGE = 9_000_000
AS_OF_YEAR = 2026


def current_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ad url: the latest scrape wins, then more views, then the higher price.

    Expressed as a max over a struct whose leading fields are the ordering key,
    so each map task keeps only its best row per url before the shuffle (a url
    exported a million times costs one row per task, not a million).  Null views
    and prices sort lowest.  ``columns`` limits the carried columns (the scan
    then reads only those); remaining ties are broken by the carried columns in
    export order.
    """
    keep = LISTING_FIELDS if columns is None else [c for c in LISTING_FIELDS if c in set(columns) | {"url"}]
    order = ["scrape_timestamp", "views", "price_lkr"]
    others = [c for c in keep if c not in order and c != "url"]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return (listings.groupBy("url").agg(best)
            .select("url", "_best.*").select(*keep))


def union_sources(*exports: DataFrame) -> DataFrame:
    """UNION ALL of per-site exports by column name; names are lower-cased and trimmed first.

    Columns missing from one export are null in its rows.  No shuffle: the
    union only concatenates partitions.
    """
    out = None
    for df in exports:
        renamed = df.toDF(*[c.strip().lower() for c in df.columns])
        out = renamed if out is None else out.unionByName(renamed, allowMissingColumns=True)
    return out


def source_rank(col: str = "source_site", order: list[str] = SOURCE_ORDER):
    rank = F.lit(len(order))
    for i, site in reversed(list(enumerate(order))):
        rank = F.when(F.col(col) == site, F.lit(i)).otherwise(rank)
    return rank


def dedup_listings(df: DataFrame, key: list[str] = DEDUP_KEY,
                   order: list[str] = SOURCE_ORDER) -> DataFrame:
    """Keep one row per duplicate key: first by fixed source order, then smallest url.

    Text keys compare as stored (case and spaces matter), with the empty string
    read as null and nulls equal to each other.  Like ``current_listings`` this
    is a min over a struct, so hot keys are combined map-side.
    """
    prepared = df.select(*[empty_to_null(F.col(c)).alias(c) if c in TEXT_KEYS else F.col(c)
                           for c in df.columns])
    rest = [c for c in prepared.columns if c not in key and c != "url"]
    first = F.min(F.struct(source_rank(order=order).alias("_rank"), F.col("url"),
                           *[F.col(c) for c in rest])).alias("_first")
    kept = prepared.groupBy(*key).agg(first)
    return kept.select(*key, "_first.*").drop("_rank").select(*prepared.columns)


def filter_bounds(df: DataFrame, price=PRICE_BOUNDS, year=YEAR_BOUNDS,
                  max_mileage=MAX_MILEAGE) -> DataFrame:
    """Drop unpriced and implausible rows; all bounds inclusive, null mileage kept."""
    return df.where(F.col("price_lkr").isNotNull()
                    & F.col("price_lkr").between(*price)
                    & F.col("year").isNotNull()
                    & F.col("year").between(*year)
                    & (F.col("mileage_km").isNull() | (F.col("mileage_km") <= max_mileage)))


def drivetrain_columns(transmission="transmission", fuel="fuel_type",
                       transmission_map=TRANSMISSION_MAP, fuel_map=FUEL_MAP):
    """Mapped transmission and fuel columns; unknown or missing values give ``Other``."""
    def mapped(col, mapping):
        key = strip_ws(F.lower(F.col(col)))
        return F.coalesce(vocabulary_lookup(key, mapping), F.lit("Other"))
    return mapped(transmission, transmission_map), mapped(fuel, fuel_map)


def normalize_drivetrain(df: DataFrame, **maps) -> DataFrame:
    trans, fuel = drivetrain_columns(**maps)
    return df.withColumns({"transmission": trans, "fuel_type": fuel})


def derive_features(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """vehicle_age = as_of_year - year; log_price and log_mileage = ln(1 + x)."""
    return df.withColumns({
        "vehicle_age": (F.lit(as_of_year) - F.col("year")).cast("int"),
        "log_price": F.log1p(F.col("price_lkr").cast("double")),
        "log_mileage": F.log1p(F.col("mileage_km").cast("double")),
    })


def rare_group(df: DataFrame, col: str, threshold: int, out: str | None = None,
               counted_on: DataFrame | None = None, rows: str = "1") -> DataFrame:
    """Fold values seen fewer than ``threshold`` times into ``Other``; title-case the rest.

    Values are compared upper-cased and trimmed; null or empty is ``Other``.
    Counts come from ``counted_on`` (default: ``df`` itself), so the grouping
    can be learned on one table and applied to another; ``rows`` tells
    how many rows each row there stands for.  The count table has
    one row per distinct value; adaptive execution broadcasts it when small and
    falls back to a sort-merge join (with skew splitting) when not.
    """
    out = out or col
    key = f"_key_{col}"
    norm = F.upper(strip_ws(F.col(col)))
    keyed = df.withColumn(key, F.when(norm == "", None).otherwise(norm))
    source = keyed if counted_on is None else counted_on.withColumn(
        key, F.when(F.upper(strip_ws(F.col(col))) == "", None).otherwise(F.upper(strip_ws(F.col(col)))))
    counts = (source.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.sum(F.expr(rows)).alias(f"_n_{col}")))
    joined = keyed.join(counts, key, "left")
    grouped = F.when(F.col(f"_n_{col}") >= threshold, title_case(F.col(key))).otherwise(F.lit("Other"))
    return joined.withColumn(out, grouped).drop(key, f"_n_{col}")


def group_rare(df: DataFrame, brand_min: int = 5, model_min: int = 8,
               counted_on: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Rare brands (< 5 rows) and models (< 8 rows, counted across brands) become Other.

    Rows are first counted by their spellings of brand and model.  Only these
    pairs are compared and grouped; every row then looks up its own pair.
    """
    pairs = lambda rows: kept(rows.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("_rows")))
    spelled, counted = pairs(df), None if counted_on is None else pairs(counted_on)
    brands = rare_group(spelled, "brand", brand_min, "_brand", counted, "_rows")
    groups = rare_group(brands, "model", model_min, "_model", counted, "_rows").drop("_rows")
    found = join_on_keys(df, written(groups, "spellings"), ["brand", "model"])
    return found.withColumns({"brand" + suffix: F.col("_brand"), "model" + suffix: F.col("_model")}).drop("_brand", "_model")


def impute_group_median(df: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Fill mileage with its year's median and engine size with its (brand, model) median.

    Known values are never changed; a group with no known value leaves null.
    Null years form their own group.  Medians are learned from ``fit_on``
    (default: ``df``) and written, so that whatever later reads the filled
    rows, also several times, only looks them up.
    """
    base = df if fit_on is None else fit_on
    by_year = written(exact_median(base, ["year"], "mileage_km", "_mileage_med"), "medians")
    by_model = written(exact_median(base, ["brand", "model"], "engine_cc", "_engine_med"), "medians")
    filled = join_on_keys(join_on_keys(df, by_year, ["year"]), by_model, ["brand", "model"])
    return (filled
            .withColumn("mileage_km", F.coalesce(F.col("mileage_km").cast("double"), F.col("_mileage_med")))
            .withColumn("engine_cc", F.coalesce(F.col("engine_cc").cast("double"), F.col("_engine_med")))
            .drop("_mileage_med", "_engine_med"))


def impute_global_median(df: DataFrame, cols=("mileage_km", "engine_cc"),
                         fit_on: DataFrame | None = None) -> DataFrame:
    """Fill remaining nulls with each column's median over all rows (after group fills).

    Each median is a one-row aggregate used as a scalar subquery, so it is
    computed once and inlined as a constant.
    """
    base = df if fit_on is None else fit_on
    medians = {c: exact_median(base, [], c, "m").scalar() for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), medians[c]) for c in cols})


# Columns of current listings that the feature table is built from.
FEATURE_INPUTS = ["url", "source_site", "brand", "model", "year", "mileage_km", "price_lkr",
                  "transmission", "fuel_type", "engine_cc", "location"]

FEATURE_SELECT = ["url", "source_site", "brand", "model", "year", "vehicle_age", "mileage_km",
                  "log_mileage", "transmission", "fuel_type", "engine_cc", "location",
                  "price_lkr", "log_price"]


def bounded_listings(current: DataFrame, merged: Observation | None = None, distinct: Observation | None = None) -> DataFrame:
    """Plausible listings without duplicates; the observations, if given, count the ``rows`` before and after deduplication."""
    rows = F.count(F.lit(1)).alias("rows")
    deduped = dedup_listings(current.observe(merged, rows) if merged else current)
    return filter_bounds(deduped.observe(distinct, rows) if distinct else deduped)


def features_before_imputation(current: DataFrame, as_of_year: int = AS_OF_YEAR, distinct: Observation | None = None) -> DataFrame:
    """The cleaning chain up to rare grouping: dedup -> bounds -> drivetrain -> derive -> group.

    Grouping reads its input several times, so listings are merged and deduplicated
    first and kept in the shared checkpoint folder.
    """
    bounded = kept(bounded_listings(current, distinct=distinct))
    mapped = normalize_drivetrain(bounded)
    derived = derive_features(mapped, as_of_year)
    grouped = group_rare(derived)
    return grouped.withColumn("location", empty_to_null(F.col("location")))


def build_feature_table(current: DataFrame, as_of_year: int = AS_OF_YEAR, distinct: Observation | None = None) -> DataFrame:
    """The 13-column modelling table (plus ``url`` as row id) from current listings."""
    return imputed_features(kept(features_before_imputation(current, as_of_year, distinct)))


def imputed_features(grouped: DataFrame) -> DataFrame:
    """``features_before_imputation`` with missing values filled.  It is read by four medians, so it should be kept in a table."""
    filled = impute_global_median(impute_group_median(grouped))
    return filled.select(
        "url", "source_site", "brand", "model", F.col("year").cast("int").alias("year"),
        "vehicle_age", F.col("mileage_km").cast("double").alias("mileage_km"), "log_mileage",
        "transmission", "fuel_type", F.col("engine_cc").cast("double").alias("engine_cc"),
        "location", "price_lkr", "log_price")


def reconcile_locations(ads: DataFrame) -> DataFrame:
    """Town and district of every ad (``url``, ``source_site``, ``location``).

    Listly writes "town, district"; the last comma parts them.  Motorbay writes
    only the town.  An ad without a district takes the one that most listly
    ads state for its town, the first in the alphabet if several are equally
    frequent.  ``district_source`` tells ``stated`` from ``inferred``.
    """
    text = F.lower(normalize_ws("location"))
    last = F.substring_index("_text", ",", -1)
    parted = (F.col("source_site") == "listly") & F.col("_text").contains(",")
    before_last = F.expr("left(_text, length(_text) - length(substring_index(_text, ',', -1)) - 1)")
    part = lambda col: empty_to_null(F.trim(col))
    split = ads.select("url", "source_site", text.alias("_text")).select(
        "url", "source_site", part(F.when(parted, before_last).otherwise(F.col("_text"))).alias("town"), part(F.when(parted, last)).alias("_stated"))
    votes = (split.where((F.col("source_site") == "listly") & F.col("town").isNotNull() & F.col("_stated").isNotNull())
             .groupBy("town", "_stated").agg(F.count("*").alias("_ads")))
    usual = votes.groupBy("town").agg(F.min(F.struct(-F.col("_ads"), "_stated"))["_stated"].alias("_usual"))
    return split.join(usual, "town", "left").select(
        "url", "source_site", "town", F.coalesce("_stated", "_usual").alias("district"),
        F.when(F.col("_stated").isNotNull(), "stated").when(F.col("_usual").isNotNull(), "inferred").alias("district_source"))

"""Label bags: the (step, label, value) candidates found on a detail page.

``resolve_fields`` turns a bag into one value per canonical field without a
shuffle: each bag is one row, and the resolution runs over its array with
higher-order functions.  The ``label_values`` selectors feed the parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parsing import (map_body_type, map_condition, parse_engine, parse_mileage,
                                       parse_price, parse_year)
from lotwise.functions.text import label_key, strip_ws, vocabulary_lookup
from lotwise.functions.vocab import SITE_LABELS, SITE_MIN_FIELDS

PRICE_KEYS = ["price"]
MILEAGE_KEYS = ["mileage", "mileage (km)"]
YEAR_KEYS = ["year", "year of manufacture", "model year", "yom"]
ENGINE_KEYS = ["engine capacity", "engine (cc)", "engine"]
CONDITION_KEYS = ["condition"]
BODY_TYPE_KEYS = ["body type"]


def label_pairs(bags: DataFrame) -> DataFrame:
    """One row per pair with its label key, keeping the bag's url and site."""
    return (bags.select("url", "source_site", "fetched_at", F.inline("pairs"))
            .withColumn("key", label_key(F.col("label"))))


def label_values(bags: DataFrame, keys: list[str], site: str | None = None) -> DataFrame:
    """Distinct raw values of pairs whose label key is one of ``keys``."""
    pairs = label_pairs(bags)
    if site:
        pairs = pairs.where(F.col("source_site") == site)
    return pairs.where(F.col("key").isin(keys)).select(F.col("value").alias("raw")).distinct()


def normalize_prices(bags: DataFrame) -> DataFrame:
    parsed = label_values(bags, PRICE_KEYS).withColumn("_p", parse_price(F.col("raw")))
    return parsed.select("raw", "_p.price_lkr", "_p.is_negotiable")


def normalize_mileage(bags: DataFrame) -> DataFrame:
    return label_values(bags, MILEAGE_KEYS).select("raw", parse_mileage(F.col("raw")).alias("mileage_km"))


def normalize_integers(bags: DataFrame) -> DataFrame:
    return label_values(bags, YEAR_KEYS).select("raw", parse_year(F.col("raw")).alias("year"))


def normalize_engine(bags: DataFrame) -> DataFrame:
    return label_values(bags, ENGINE_KEYS).select("raw", parse_engine(F.col("raw")).alias("engine_cc"))


def normalize_condition(bags: DataFrame) -> DataFrame:
    return label_values(bags, CONDITION_KEYS).select("raw", map_condition(F.col("raw")).alias("condition"))


def normalize_body_type(bags: DataFrame, frontier_merged: DataFrame, site: str = "listly") -> DataFrame:
    """Body-type wording mapped to car / suv / van, falling back to the url's discovery hint."""
    pairs = label_pairs(bags).where((F.col("source_site") == site) & F.col("key").isin(BODY_TYPE_KEYS))
    hints = frontier_merged.select("url", F.col("body_type").alias("_hint"))
    with_hint = (pairs.join(hints, "url", "left")
                 .select(F.col("value").alias("raw"), F.coalesce(F.col("_hint"), F.lit("")).alias("hint"))
                 .distinct())
    return with_hint.select("raw", "hint", map_body_type(F.col("raw"), F.col("hint")).alias("body_type"))


def _site_lookup(key: Column, site: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, mapping in SITE_LABELS.items():
        out = F.when(site == name, vocabulary_lookup(key, mapping)).otherwise(out)
    return out


def _site_threshold(site: Column) -> Column:
    out = F.lit(0)
    for name, n in SITE_MIN_FIELDS.items():
        out = F.when(site == name, F.lit(n)).otherwise(out)
    return out


def with_resolved_fields(bags: DataFrame, out: str = "resolved", pairs: str = "pairs",
                         site: str = "source_site", value_checked_steps=(1, 2)) -> DataFrame:
    """Add ``out``: array<struct<field, step, pos, value>>, the winning pair of each field.

    Pairs are mapped to canonical fields through the site's label aliases;
    empty values are dropped, and in ``value_checked_steps`` so are values that
    are themselves a label.  A step contributes only while fewer than the
    site's minimum number of fields are known from earlier steps; the first
    pair per field (earlier step, then earlier position) wins.  Every
    intermediate array is its own column, so each is computed once per bag;
    the work is linear in the bag size apart from one sort.
    """
    site_col = F.col(site)
    tagged = F.transform(F.col(pairs), lambda p, i: F.struct(
        _site_lookup(label_key(p["label"]), site_col).alias("field"),
        p["step"].alias("step"), i.alias("pos"),
        strip_ws(p["value"]).alias("value"),
        _site_lookup(label_key(p["value"]), site_col).isNotNull().alias("value_is_label")))
    eligible = F.filter("_tagged", lambda t: t["field"].isNotNull() & t["value"].isNotNull()
                        & (t["value"] != "")
                        & ~(t["step"].isin(*value_checked_steps) & t["value_is_label"]))
    steps = F.array_sort(F.array_distinct(F.transform("_eligible", lambda t: t["step"])))
    open_steps = F.filter("_steps", lambda s: F.size(F.array_distinct(F.transform(
        F.filter("_eligible", lambda q: q["step"] < s), lambda q: q["field"]))) < _site_threshold(site_col))
    ordered = F.array_sort(F.transform(
        F.filter("_eligible", lambda t: F.array_contains(F.col("_open_steps"), t["step"])),
        lambda t: F.struct(t["field"].alias("field"), t["step"].alias("step"), t["pos"].alias("pos"),
                           t["value"].alias("value"))))
    first = F.filter("_ordered", lambda t, i: (i == 0) | (F.get(F.col("_ordered"), i - 1)["field"] != t["field"]))
    return (bags.withColumn("_tagged", tagged).withColumn("_eligible", eligible)
            .withColumn("_steps", steps).withColumn("_open_steps", open_steps)
            .withColumn("_ordered", ordered).withColumn(out, first)
            .drop("_tagged", "_eligible", "_steps", "_open_steps", "_ordered"))


def resolve_fields(bags: DataFrame) -> DataFrame:
    """One row per bag and resolved field, computed inside each bag's row (no shuffle).

    ``inline_outer`` plus a null filter is used instead of ``inline``: the
    optimizer would otherwise infer a non-empty-array filter for the generator
    and push it below the projections, re-inlining every intermediate array.
    """
    return (with_resolved_fields(bags, "_resolved")
            .select("url", "fetched_at", F.inline_outer("_resolved"))
            .where(F.col("field").isNotNull())
            .select("url", "fetched_at", "field", "value", "step"))

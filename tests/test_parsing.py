"""Text parsers and vocabularies at the edges of their rules (all values are invented)."""

import pytest
from pyspark.sql import functions as F

from lotwise.functions import parsing
from lotwise.functions.text import label_key, normalize_ws, title_case


def check(spark, parser, cases):
    """``cases`` maps raw values to results; one job parses all of them."""
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(cases)], "i int, raw string")
    got = {r.i: r.got for r in df.select("i", parser(F.col("raw")).alias("got")).collect()}
    for i, (raw, want) in enumerate(cases):
        found = tuple(got[i]) if isinstance(want, tuple) else got[i]
        assert found == want, raw


def test_prices(spark):
    asked, nothing = (None, True), (None, False)
    check(spark, parsing.parse_price, [
        (None, nothing), ("-", asked), (" . NEG . ", asked), ("ask the owner", asked),
        ("7.25lakh", (725_000, False)), ("1,2,3 lakhs", (12_300_000, False)), ("0.000025 lakh", (2, False)),  # half to even
        ("0.5 MILLION", (500_000, False)), ("4.4.4 million", asked), ("3 mnx", (3, False)),
        ("from 9,007 up to 9", (90_079, False)), ("18446744073709551616", nothing)])


def test_mileage(spark):
    check(spark, parsing.parse_mileage, [
        ("88 KM", 88), ("1,204km (750 miles)", 1204), ("km 77", None), ("6 Km 5 km 4", 65), (" ", None), ("٣٤", 34), (None, None)])


def test_years(spark):
    check(spark, parsing.parse_year, [("1900", 1900), ("2101", None), ("1-9-9-9", 1999), ("soon", None), (None, None)])


def test_engine(spark):
    check(spark, parsing.parse_engine, [
        ("3L", 3000), ("0.66", 660), ("10.0", 100), ("998cc", 998), ("9.5 litres", 9500), ("12 l", 12), ("fuel cell", None), (None, None)])


def test_condition(spark):
    check(spark, parsing.map_condition, [
        ("IMPORT", "import"), (" registered\tused", "registered used"), (" Unregistered ", "reconditioned"), ("As  Is", "as is"), (None, "")])


@pytest.mark.parametrize("raw, hint, want", [("JEEP", "", "suv"), ("Coupe/Sports", "van", "car"), ("mini  van", "car", "van"),
                                             ("Lorry", "suv", "lorry"), (" ", "van", "van"), (None, None, "")])
def test_body_type(spark, raw, hint, want):
    df = spark.createDataFrame([(raw, hint)], "raw string, hint string")
    assert df.select(parsing.map_body_type(F.col("raw"), F.col("hint"))).first()[0] == want


def test_sellers_are_hashed_without_case_or_outer_space(spark):
    df = spark.createDataFrame([(" Ines Okafor",), ("INES OKAFOR ",), ("Ines  Okafor",)], "name string")
    first, second, third = (r[0] for r in df.select(parsing.seller_hash(F.col("name"))).collect())
    assert first == second != third and len(first) == 16
    check(spark, parsing.seller_hash, [(None, ""), (" ", "")])
    check(spark, parsing.dealer_guess, [("DOCKSIDE MOTORS", True), ("Ines", False), ("Orlis Imports", True), ("Tern & Sons (Pvt) Ltd.", True), ("Vincent", False), ("Altdorf", False), (" ", None), (None, None)])


def test_mileage_flags(spark):
    low, high = "mileage_implausibly_low", "mileage_implausibly_high"
    rows = [(999, 2023, "used", low), (999, 2024, "used", None), (1000, 2001, "used", None), (1_000_001, 2024, "", high),
            (1_000_000, 1990, None, None), (1_000_001, 2025, "used", None), (5, 2000, "BRAND NEW body", None), (5, 2000, "new", low),
            (5, 2031, "used", None), (5, None, "used", None), (None, 2000, "used", None)]
    df = spark.createDataFrame(rows, "km long, year int, cond string, want string")
    for r in df.select("*", parsing.mileage_flag(F.col("km"), F.col("year"), F.col("cond")).alias("got")).collect():
        assert r.got == r.want, r


def test_text_forms(spark):
    check(spark, title_case, [("mx5 rs", "Mx5 Rs"), ("ÖRE-sund", "Öre-Sund"), (None, None)])
    check(spark, normalize_ws, [("\n one\t\ttwo ", "one two"), (None, "")])
    check(spark, label_key, [(" Fuel : ", "fuel"), ("a::", "a:")])

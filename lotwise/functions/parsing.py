"""Column expressions that turn raw listing text into typed values.

All are built-in Spark expressions (regex, translate, try_cast), so they run
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import collapse_ws, strip_ws, vocabulary_lookup
from lotwise.functions.vocab import BODY_TYPE_MAP, CONDITION_MAP, COMPANY_FORMS, NO_PRICE_TOKENS, VEHICLE_TRADE


def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, with its ASCII equivalent (built by rule)."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script with ASCII 0-9."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def digits_only(col: Column) -> Column:
    """All decimal digits of ``col`` joined, as a long; null if none or beyond 64 bits."""
    joined = F.regexp_replace(ascii_digits(col), r"[^0-9]", "")
    return F.when(joined == "", None).otherwise(joined.try_cast("bigint"))


def parse_price(raw: Column, no_price_tokens=NO_PRICE_TOKENS) -> Column:
    """struct(price_lkr, is_negotiable) from a raw price text.

    In order: null -> (null, false); a no-price token -> (null, true);
    "<number> lakh" -> number x 100,000; "<number> million|mn" -> number x
    1,000,000 (half to even); a malformed number -> (null, true); otherwise
    all digits joined, none -> (null, true), beyond 64 bits -> (null, false).
    """
    text = F.lower(ascii_digits(raw))
    token = F.regexp_replace(strip_ws(text), r"^[. ]+|[. ]+$", "")
    lakh = F.regexp_extract(text, r"([0-9,.]+)\s*lakh", 1)
    million = F.regexp_extract(text, r"([0-9,.]+)\s*(?:million|mn)\b", 1)

    def scaled(run, factor):
        number = F.regexp_replace(run, ",", "").try_cast("double")
        return F.bround(number * F.lit(float(factor)), 0).try_cast("bigint")

    digits = F.regexp_replace(text, r"[^0-9]", "")
    price = (F.when(raw.isNull(), None)
             .when(token.isin(*no_price_tokens), None)
             .when(lakh != "", scaled(lakh, 100_000))
             .when(million != "", scaled(million, 1_000_000))
             .when(digits == "", None)
             .otherwise(digits.try_cast("bigint")))
    negotiable = (F.when(raw.isNull(), F.lit(False))
                  .when(token.isin(*no_price_tokens), F.lit(True))
                  .when(lakh != "", scaled(lakh, 100_000).isNull())
                  .when(million != "", scaled(million, 1_000_000).isNull())
                  .when(digits == "", F.lit(True))
                  .otherwise(F.lit(False)))
    return F.struct(price.alias("price_lkr"), negotiable.alias("is_negotiable"))


def parse_mileage(raw: Column) -> Column:
    """Digits before the first lower-case ``km`` (or of the whole text) as kilometres."""
    head = F.when(F.lower(raw).contains("km"), F.substring_index(raw, "km", 1)).otherwise(raw)
    joined = F.regexp_replace(ascii_digits(head), r"[^0-9]", "")
    return F.when(raw.isNull() | (raw == "") | (joined == ""), None).otherwise(joined.try_cast("bigint"))


def parse_int(raw: Column) -> Column:
    joined = F.regexp_replace(ascii_digits(raw), r"[^0-9]", "")
    return F.when(joined == "", None).otherwise(joined.try_cast("bigint"))


def parse_year(raw: Column, lo: int = 1900, hi: int = 2100) -> Column:
    """Digits of the text joined as a year; null outside [lo, hi]."""
    value = parse_int(raw)
    return F.when(value.between(lo, hi), value.cast("int"))


def parse_engine(raw: Column) -> Column:
    """Engine size in cc; small litre figures ("1.5L", "2.0") are read as litres."""
    t = strip_ws(F.lower(ascii_digits(raw)))
    first = F.regexp_extract(t, r"([0-9]+(?:\.[0-9]+)?)", 1)
    number = F.when(first != "", first.try_cast("double"))
    litres = (t.contains("l") | (t.contains(".") & (F.length(t) <= 4))) & (number < 10)
    return (F.when(raw.isNull(), None)
            .when(F.coalesce(litres, F.lit(False)), (number * 1000).cast("bigint"))
            .otherwise(parse_int(t)))


def canonical_key(raw: Column) -> Column:
    """White space collapsed, trimmed and lower-cased; the lookup key of the vocabularies."""
    return F.lower(collapse_ws(raw))


def map_condition(raw: Column, mapping=CONDITION_MAP) -> Column:
    key = canonical_key(raw)
    return F.coalesce(vocabulary_lookup(key, mapping), key, F.lit(""))


def map_body_type(raw: Column, hint: Column, mapping=BODY_TYPE_MAP) -> Column:
    key = canonical_key(raw)
    mapped = F.coalesce(vocabulary_lookup(key, mapping), key, F.lit(""))
    return F.when(mapped == "", F.coalesce(hint, F.lit(""))).otherwise(mapped)


def dealer_guess(name: Column, forms=COMPANY_FORMS, trade=VEHICLE_TRADE) -> Column:
    """True if a seller is named like a business: with a company form, or a word that begins as one of ``trade``.  Null without a name.

    A site in another language passes its own lists of lower-case words.
    """
    business = rf"(?iU)\b(?:(?:{'|'.join(map(re.escape, forms))})\b|{'|'.join(map(re.escape, trade))})"
    return F.when(name.isNull() | (strip_ws(name) == ""), None).otherwise(name.rlike(business))


def seller_hash(name: Column) -> Column:
    """First 16 hex digits of SHA-256 of the trimmed, lower-cased name; "" without a name."""
    key = F.lower(strip_ws(name))
    return F.when(name.isNull() | (key == ""), F.lit("")).otherwise(F.substring(F.sha2(key, 256), 1, 16))


EXEMPT_CONDITIONS = ["brand new", "unregistered"]


def mileage_flag(mileage: Column, year: Column, condition: Column, as_of_year: int = 2026,
                 exempt=EXEMPT_CONDITIONS) -> Column:
    """``mileage_implausibly_low`` / ``_high`` or null; flags, never corrects."""
    age = F.greatest(F.lit(as_of_year) - year, F.lit(0))
    cond = F.lower(F.coalesce(condition, F.lit("")))
    exempted = F.lit(False)
    for term in exempt:
        exempted = exempted | cond.contains(term)
    return (F.when(mileage.isNull() | year.isNull(), None)
            .when(age <= 1, None)
            .when(exempted, None)
            .when((mileage < 1000) & (age >= 3), F.lit("mileage_implausibly_low"))
            .when(mileage > 1_000_000, F.lit("mileage_implausibly_high")))

"""Extraction from stored detail pages into canonical listings.

One Arrow-batched Python pass per page (``page_facts``) builds the element
tree and emits the page's text, meta tags, class-selected texts and candidate
label/value pairs; choosing among candidates, the regex step, field
resolution and all parsing are Spark expressions on its output.  Filter and
prune pages before the pass: Catalyst cannot push anything through it.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import dom
from lotwise.functions.parsing import (dealer_guess, map_body_type, map_condition, mileage_flag,
                                       parse_int, parse_mileage, parse_price, parse_year, seller_hash)
from lotwise.functions.text import collapse_ws, empty_to_null, normalize_ws
from lotwise.operators.labels import with_resolved_fields
from lotwise.schemas import LISTING_FIELDS
from lotwise.session import bound_arrow_batches, ship_by_value

_PAIR = pa.struct([("position", pa.int32()), ("label", pa.string()), ("value", pa.string())])
_ARROW_FACTS = [
    ("text", pa.string()), ("lines", pa.string()),
    ("meta", pa.list_(pa.struct([("property", pa.string()), ("name", pa.string()), ("content", pa.string())]))),
    ("h1", pa.string()),
    ("class_pairs", pa.list_(_PAIR)), ("table_pairs", pa.list_(_PAIR)), ("adjacent_pairs", pa.list_(_PAIR)),
    ("sibling_pairs", pa.list_(_PAIR)), ("parent_pairs", pa.list_(_PAIR)),
    ("price_amount", pa.string()),
    ("cards", pa.list_(pa.struct([("title", pa.string()), ("chips", pa.list_(pa.string())), ("body", pa.string())]))),
    ("seller_info", pa.string()), ("premium", pa.bool_()), ("views_count", pa.string()),
    ("member", pa.bool_()), ("failed", pa.bool_()),
]
_PAIR_DDL = "array<struct<position:int,label:string,value:string>>"
FACTS_DDL = (
    "text string, lines string, meta array<struct<property:string,name:string,content:string>>, "
    f"h1 string, class_pairs {_PAIR_DDL}, table_pairs {_PAIR_DDL}, adjacent_pairs {_PAIR_DDL}, "
    f"sibling_pairs {_PAIR_DDL}, parent_pairs {_PAIR_DDL}, price_amount string, "
    "cards array<struct<title:string,chips:array<string>,body:string>>, seller_info string, "
    "premium boolean, views_count string, member boolean, failed boolean")


#: Bytes of pages that a Python worker is given at a time, and pages whose facts it holds at a time.
BATCH_BYTES = 8 << 20
PAGES_AT_ONCE = 64


def _facts_batches(batches, key_fields):
    schema = None
    for batch in (whole.slice(i, PAGES_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, PAGES_AT_ONCE)):
        out = []
        for row in batch.to_pylist():
            rec = {k: row[k] for k in key_fields}
            try:
                rec.update(dom.page_facts(row["html"], row["source_site"]), failed=False)
            except Exception:  # one broken page must not end the job: it is marked, counted and skipped
                rec.update(dom.page_facts(None), failed=True)
            out.append(rec)
        if schema is None:
            schema = pa.schema([batch.schema.field(k) for k in key_fields] + _ARROW_FACTS)
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def page_facts(pages: DataFrame) -> DataFrame:
    """Per page: its key columns plus the facts of the DOM pass (html dropped); ``failed`` marks pages that broke it."""
    ship_by_value(dom, sys.modules[__name__])
    bound_arrow_batches(pages.sparkSession, BATCH_BYTES)
    keys = [c for c in pages.columns if c != "html"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")
    return pages.mapInArrow(lambda it: _facts_batches(it, keys), f"{ddl}, {FACTS_DDL}")


def meta_value(name: str) -> Column:
    """content of the first meta whose property is ``name``, else whose name is; empty is missing."""
    def first(attr):
        return F.get(F.filter("meta", lambda m: m[attr] == name), 0)
    return empty_to_null(F.when(first("property").isNotNull(), first("property")["content"]).otherwise(first("name")["content"]))


def page_meta(facts: DataFrame) -> DataFrame:
    h1 = empty_to_null(collapse_ws(F.col("h1")))
    return facts.select("url", F.coalesce(meta_value("og:title"), h1).alias("og_title"),
                        meta_value("og:description").alias("og_description"),
                        meta_value("description").alias("description"))


def page_text(facts: DataFrame) -> DataFrame:
    return facts.select("url", normalize_ws(F.col("text")).alias("text"))


def explode_pairs(facts: DataFrame, column: str) -> DataFrame:
    return facts.select("url", F.inline(column)).select("url", "position", "label", "value")


# Regex step (last) on page text.  Layout A: a label, with or without a colon, then
# everything up to the next label or "Description".
_A_LABELS = sorted(dom.LISTLY_LABEL_WORDS, key=len, reverse=True)
_A_NEXT = "|".join(w.replace("/", r"\/") for w in _A_LABELS)
# Layout B: label/value patterns that also match labels glued to their values.
_B_NEXT = r"Make|Model|Year|YOM|Mileage|Gear|Fuel Type|Engine|Condition|Location|Price|Posted by|Options|$"
_B_PATTERNS = [
    ("make", rf"(?i)Make\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
    ("model", rf"(?i)Model\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
    ("year", r"(?i)(?:Year|YOM)\s*:?\s*((?:19|20)[0-9]{2})"),
    ("mileage", r"(?i)Mileage(?:\s*\(km\))?\s*:?\s*([0-9][0-9,]*(?:\s*km)?)"),
    ("gear", rf"(?i)Gear\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
    ("fuel type", rf"(?i)Fuel\s*Type\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
    ("engine (cc)", rf"(?i)Engine(?:\s*\(cc\))?\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
    ("condition", rf"(?i)Condition\s*:?\s*(.+?)\s*(?={_B_NEXT})"),
]


def regex_pairs(text: Column, site: Column) -> Column:
    """array<struct<label, value>> of the regex step for the page's layout."""
    a = [F.struct(F.lit(w).alias("label"),
                  F.regexp_extract(text, rf"(?i)(?<![A-Za-z]){_escape(w)}(?![A-Za-z])\s*:?\s*(.+?)\s*"
                                         rf"(?=(?<![A-Za-z])(?:{_A_NEXT}|Description)(?![A-Za-z]))", 1).alias("value"))
         for w in _A_LABELS]
    b = [F.struct(F.lit(label).alias("label"), F.regexp_extract(text, pattern, 1).alias("value"))
         for label, pattern in _B_PATTERNS]
    chosen = F.when(site == "listly", F.array(*a)).otherwise(F.array(*b))
    return F.filter(chosen, lambda p: p["value"] != "")


def _escape(word: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}/" else ch for ch in word)


def pairs_by_regex(facts: DataFrame) -> DataFrame:
    pairs = regex_pairs(normalize_ws(F.col("text")), F.col("source_site"))
    return facts.select("url", F.posexplode_outer(pairs).alias("pos", "p")).where(F.col("p").isNotNull()).select(
        "url", (F.col("pos") + 1).alias("position"), F.col("p.label"), F.col("p.value"))


def label_bags(facts: DataFrame) -> DataFrame:
    """The page's candidates as a label bag: (step, label, value) in page order, step by step."""
    def step(n, col):
        return F.transform(F.col(col), lambda p: F.struct(F.lit(n).alias("step"), p["label"].alias("label"),
                                                          p["value"].alias("value")))
    regex = F.transform(regex_pairs(normalize_ws(F.col("text")), F.col("source_site")),
                        lambda p: F.struct(F.lit(3).alias("step"), p["label"].alias("label"),
                                           p["value"].alias("value")))
    b = F.concat(step(0, "class_pairs"), step(1, "table_pairs"), step(2, "adjacent_pairs"), regex)
    a = F.concat(step(1, "sibling_pairs"), step(2, "parent_pairs"), regex)
    return facts.withColumn("pairs", F.when(F.col("source_site") == "listly", a).otherwise(b))


_RS_AMOUNT = r"(Rs\.?\s*[0-9][0-9,]*(?:\.[0-9]+)?(?:\s*(?:lakhs?|million|mn))?)"


def price_text(facts: DataFrame, fields: Column) -> Column:
    """Raw price text through the layout's chain of fallbacks."""
    text = normalize_ws(F.col("text"))
    meta_desc = meta_value("description")
    og_desc = meta_value("og:description")
    a = F.coalesce(empty_to_null(F.regexp_extract(text, _RS_AMOUNT, 1)),
                   empty_to_null(F.regexp_extract(og_desc, _RS_AMOUNT, 1)))
    price_amount = empty_to_null(collapse_ws(F.col("price_amount")))
    b = F.coalesce(
        F.when(price_amount.rlike(r"[0-9]") | F.lower(price_amount).contains("negotiab"), price_amount),
        empty_to_null(F.regexp_extract(meta_desc, _RS_AMOUNT, 1)),
        F.when(F.lower(meta_desc).contains("negotiab"), F.lit("Negotiable")),
        empty_to_null(F.regexp_extract(text, r"Price\s*:?\s*" + _RS_AMOUNT, 1)),
        fields["price"])
    return F.when(F.col("source_site") == "listly", a).otherwise(b)


def seller_name(facts: DataFrame) -> Column:
    """Seller name: A after "For sale by" up to a phone number, Click or Chat; B after "Posted by"."""
    text = normalize_ws(F.col("text"))
    a = F.regexp_extract(text, r"For sale by\s+(.+?)\s*(?=\+?[0-9][0-9 -]{8,}|Click|Chat|$)", 1)
    b_source = F.coalesce(F.col("seller_info"), F.col("lines"))
    b = F.regexp_extract(b_source, r"Posted by\s+([^\n·,]+?)\s*(?=[\n·,]|$)", 1)
    return empty_to_null(F.trim(F.when(F.col("source_site") == "listly", a).otherwise(b)))


def sections(facts: DataFrame, fields: Column) -> tuple[Column, Column]:
    """(options array, description) of a page."""
    def card(title):
        hits = F.filter("cards", lambda c: F.lower(F.coalesce(c["title"], F.lit(""))) == title)
        return F.get(hits, 0)
    opts_card, more_card = card("options"), card("more details")
    b_options = F.coalesce(
        F.when(F.size(opts_card["chips"]) > 0, opts_card["chips"]),
        F.when(opts_card["body"].isNotNull(), F.split(opts_card["body"], r"\s*,\s*")),
        F.when(fields["options"].isNotNull(), F.split(fields["options"], r"\s*,\s*")),
        F.array().cast("array<string>"))
    b_desc = F.coalesce(
        F.when(F.size(more_card["chips"]) > 0, F.array_join(more_card["chips"], ", ")),
        more_card["body"], fields["description"], F.lit(""))
    text = normalize_ws(F.col("text"))
    a_desc = F.regexp_extract(text, r"Description\s*(.*?)\s*For sale by", 1)
    listly = F.col("source_site") == "listly"
    return (F.when(listly, F.array().cast("array<string>")).otherwise(b_options),
            F.when(listly, a_desc).otherwise(b_desc))


def posting(facts: DataFrame, fields: Column, og_title: Column) -> tuple[Column, Column]:
    """(ad_date wording, location) of a page."""
    text = normalize_ws(F.col("text"))
    a_date = F.regexp_extract(text, r"(Posted on .+?[ap]m)\b", 1)
    a_loc = F.regexp_extract(text, r"Posted on .+?[ap]m\s*,\s*(.+?)\s+[0-9][0-9,]*\s+views", 1)
    a_loc = F.regexp_replace(F.regexp_replace(a_loc, r"\s*,\s*", ", "), r"^,\s*|,\s*$", "")
    a_loc_fallback = F.regexp_extract(og_title, r"\bin\s+(.+)$", 1)
    a_location = F.coalesce(empty_to_null(a_loc), F.lit(""))
    a_location = F.when(a_location == "", a_loc_fallback).otherwise(a_location)
    listly = F.col("source_site") == "listly"
    return (F.when(listly, a_date).otherwise(F.coalesce(fields["ad_date"], F.lit(""))),
            F.when(listly, a_location).otherwise(F.coalesce(fields["location"], F.lit(""))))


def engagement(facts: DataFrame) -> tuple[Column, Column]:
    """(views, is_promoted) of a page."""
    text = normalize_ws(F.col("text"))
    a_views = parse_int(F.regexp_extract(text, r"([0-9][0-9,]*)\s+views\b", 1))
    a_promoted = text.contains("FEATURED") | text.contains("Top ad")
    listly = F.col("source_site") == "listly"
    return (F.when(listly, a_views).otherwise(parse_int(F.col("views_count"))),
            F.when(listly, a_promoted).otherwise(F.coalesce(F.col("premium"), F.lit(False))))


def listing_id(url: Column, site: Column) -> Column:
    path = F.regexp_extract(F.regexp_replace(url, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$", 1)
    last = F.regexp_extract(path, r"([^/]+)/*$", 1)
    digits = F.regexp_extract(path, r"([0-9]+)$", 1)
    b = (F.when(digits != "", digits).when(last.contains("-"), F.substring_index(last, "-", -1))
         .otherwise(last))
    return F.when(site == "motorbay", b).otherwise(last)


def extract_listings(facts: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """The 28-field canonical listing of every page (plus the seller name, before it is dropped)."""
    bags = with_resolved_fields(label_bags(facts), "_resolved")
    fields = F.map_from_entries(F.transform("_resolved", lambda p: F.struct(p["field"], p["value"])))
    staged = bags.withColumn("_f", fields)
    f = F.col("_f")
    og_title = F.coalesce(meta_value("og:title"), empty_to_null(collapse_ws(F.col("h1"))))
    price_raw = F.coalesce(price_text(staged, f), F.lit(""))
    options, description = sections(staged, f)
    ad_date, location = posting(staged, f, og_title)
    views, promoted = engagement(staged)
    name = seller_name(staged)
    listly = F.col("source_site") == "listly"
    text = normalize_ws(F.col("text"))
    out = staged.select(
        listing_id(F.col("url"), F.col("source_site")).alias("listing_id"), "source_site", "url",
        F.col("fetched_at").alias("scrape_timestamp"), ad_date.alias("ad_date"),
        F.coalesce(og_title, F.lit("")).alias("title"),
        F.coalesce(f["brand"], F.lit("")).alias("brand"), F.coalesce(f["model"], F.lit("")).alias("model"),
        F.when(listly, F.coalesce(f["trim"], F.lit(""))).otherwise(F.lit("")).alias("trim"),
        f["year"].alias("_year_raw"), price_raw.alias("price_raw"),
        F.coalesce(f["mileage"], F.lit("")).alias("mileage_raw"),
        F.coalesce(f["fuel_type"], F.lit("")).alias("fuel_type"),
        F.coalesce(f["transmission"], F.lit("")).alias("transmission"),
        f["engine"].alias("_engine_raw"),
        F.when(listly, map_body_type(f["body_type"], F.col("body_type")))
         .otherwise(F.coalesce(F.col("body_type"), F.lit(""))).alias("body_type"),
        map_condition(f["condition"]).alias("condition"),
        location.alias("location"), options.alias("options"), description.alias("description"),
        name.alias("seller_name"), F.col("member"), promoted.alias("is_promoted"),
        views.alias("views"), text.alias("_text"))
    parsed = parse_price(F.col("price_raw"))
    out = out.withColumns({
        "year": parse_year(F.col("_year_raw")),
        "price_lkr": parsed["price_lkr"],
        "_price_neg": parsed["is_negotiable"],
        "mileage_km": parse_mileage(F.col("mileage_raw")),
        "engine_cc": parse_int(F.col("_engine_raw")),
    })
    out = out.withColumns({
        "is_negotiable": F.when(F.col("source_site") == "listly",
                                F.lower(F.col("_text")).rlike(r"\bnegotiable\b"))
                          .otherwise(F.col("_price_neg")),
        "seller_hash": seller_hash(F.col("seller_name")),
        "is_dealer_guess": F.when((F.col("source_site") == "listly") & F.col("member"), F.lit(True))
                           .otherwise(dealer_guess(F.col("seller_name"))),
    })
    out = out.withColumn("parse_warnings", collect_warnings(as_of_year))
    return out.select(*LISTING_FIELDS, "seller_name")


def collect_warnings(as_of_year: int = 2026) -> Column:
    """Ordered warnings: unparsed price, mileage flag, then missing brand/make, model, year, location."""
    listly = F.col("source_site") == "listly"
    blank = lambda c: F.coalesce(F.trim(c) == "", F.lit(True))
    unparsed = F.col("price_lkr").isNull() & (listly | ~F.coalesce(F.col("_price_neg"), F.lit(False)))
    flag = mileage_flag(F.col("mileage_km"), F.col("year"), F.col("condition"), as_of_year)
    items = F.array(
        F.when(unparsed, F.lit("price_unparsed")),
        flag,
        F.when(blank(F.col("brand")), F.when(listly, F.lit("missing_brand")).otherwise(F.lit("missing_make"))),
        F.when(blank(F.col("model")), F.lit("missing_model")),
        F.when(blank(F.col("_year_raw")), F.lit("missing_year")),
        F.when(listly & blank(F.col("location")), F.lit("missing_location")))
    return F.array_compact(items)

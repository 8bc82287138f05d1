"""Extraction from pages built for these tests (makes, sellers, towns and values are invented)."""

import datetime as dt
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotwise.functions import dom
from lotwise.operators import crawl, pages
from lotwise.plans import extract_jobs
from lotwise.schemas import PAGE_FETCHES

AT = dt.datetime(2026, 5, 9, 8, 30)
SCHEMA = "url string, source_site string, body_type string, fetched_at timestamp_ntz, html string"
LISTLY, MOTORBAY = "https://www.listly.example.com/en/ad/", "https://www.motorbay.example.com/buy/"


def definition_page(fields, description, seller="Harbour Motors"):
    """Layout A with its labels in a definition list."""
    items = "".join(f"<dt>{label}:</dt><dd>{value}</dd>" for label, value in fields.items())
    return ("<!doctype html><head><style>p{color:red}</style></head><body><article><h1>Velda Tern wagon</h1>"
            "<p>Posted on 02 Feb 9:05 am, Nordhaven, Westmark 41 views</p><p><b>Rs 3,475,500</b></p>"
            f"<dl>{items}</dl><h2>Description</h2><p>{description}</p><footer>For sale by {seller} Click to call</footer></article>")


def cell_page(rows):
    """Layout B with its labels in table cells."""
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f"<body><h1>Orlis Pico</h1><table>{cells}</table><div class='price-amount'>Rs. 1,260,000</div></body>"


def _listing(spark, url, site, html, hint=""):
    return pages.extract_listings(pages.page_facts(spark.createDataFrame([(url, site, hint, AT, html)], SCHEMA))).first()


def test_definition_list_page(spark):
    fields = {"Brand": "Velda", "Model": "Tern", "Year of Manufacture": "2021", "Condition": "Antique",
              "Body type": "Station wagon", "Engine capacity": "1,790 cc", "Mileage": "64,200 km"}
    words = "roomy " * 1700
    row = _listing(spark, LISTLY + "velda-tern-9", "listly", definition_page(fields, words))
    assert (row.brand, row.model, row.year, row.condition, row.body_type) == ("Velda", "Tern", 2021, "antique", "car")
    assert (row.price_lkr, row.engine_cc, row.mileage_km, row.views) == (3_475_500, 1790, 64_200, 41)
    assert row.location == "Nordhaven, Westmark" and row.ad_date == "Posted on 02 Feb 9:05 am"
    assert row.description == words.strip()  # whole, however long
    assert row.seller_name == "Harbour Motors" and row.is_dealer_guess and not row.is_promoted


def test_table_cell_page(spark):
    html = cell_page([["Make", "Orlis", "Model", "Pico"], ["YOM", "2011", "Mileage (km)", "98,400"]])
    row = _listing(spark, MOTORBAY + "orlis-pico-77", "motorbay", html, "van")
    assert (row.listing_id, row.brand, row.model, row.year, row.mileage_km) == ("77", "Orlis", "Pico", 2011, 98_400)
    assert (row.price_lkr, row.body_type, row.options) == (1_260_000, "van", [])


def test_table_pairs_stay_within_their_row():
    found = dom.page_facts(cell_page([["a", "b", "c"], ["d"]]), "motorbay")["table_pairs"]
    assert [(p["label"], p["value"]) for p in found] == [("a", "b"), ("b", "c")]


def test_labels_in_running_text_need_no_colon_and_keep_long_values(spark):
    trim = "plus " * 40
    text = f"Brand Velda Model: Tern Edition {trim} Mileage 5 km Description none"
    facts = spark.createDataFrame([("u", "listly", text)], "url string, source_site string, text string")
    found = {r.label: r.value for r in pages.pairs_by_regex(facts).collect()}
    assert found["brand"] == "Velda" and found["model"] == "Tern" and found["edition"] == trim.strip() and found["mileage"] == "5 km"


def test_seller_name_of_any_length(spark):
    name = "Very " * 20 + "Long Name"
    row = _listing(spark, MOTORBAY + "x-1", "motorbay", f"<div class=seller-info>Posted by {name}, Westmark</div>")
    assert row.seller_name == name


def test_first_meta_element_counts_even_if_empty(spark):
    html = '<meta property="og:title" content=""><meta property="og:title" content="later"><meta name="description" content="A &amp; B"><h1>Head</h1>'
    facts = pages.page_facts(spark.createDataFrame([("u", "listly", "", AT, html)], SCHEMA))
    row = pages.page_meta(facts).first()
    assert (row.og_title, row.og_description, row.description) == ("Head", None, "A & B")


def test_deep_nesting_is_read_and_pairs_do_not_multiply():
    facts = dom.page_facts("<b>" * 5000 + "deep", "motorbay")
    assert facts["text"] == "deep"
    nested = dom.page_facts("<div>" * 80 + "<p>one</p><p>two</p>", "motorbay")["adjacent_pairs"]
    assert len(nested) <= 81 and ("one", "two") in [(p["label"], p["value"]) for p in nested]


@pytest.mark.parametrize("tags", ["<b>", "<div>", "<span>", "<li>", "<h1>", "<td>", "<dt>x<b>"])
@pytest.mark.parametrize("site", ["listly", "motorbay"])
def test_unclosed_tags_around_long_texts_cost_no_more(tags, site):
    words = "some words " * 45_000
    began = time.process_time()
    facts = dom.page_facts(tags * 5000 + words, site)
    assert facts["text"].endswith(words.strip()) and time.process_time() - began < 5


def _pairs(found):
    return [(p["label"], p["value"]) for p in found]


def test_pairs_by_class_take_the_first_label_and_value_of_each_row():
    html = """<div class="detail-row wide"><i class=detail-label>Make</i><p><b class=detail-value>Orlis <i>Pico</i></b><b class=detail-value>later</b></p></div>
      <div class=detail-row><i class=detail-label>no value</i></div><b class=detail-value>outside</b>
      <ul class=detail-row><li class=detail-value>2014<li class=detail-label>Year</ul>"""
    assert _pairs(dom.page_facts(html, "motorbay")["class_pairs"]) == [("Make", "Orlis Pico"), ("Year", "2014")]


def test_pairs_by_sibling_and_parent():
    html = "<section><span>Brand:</span> <em>Velda</em></section><div><p>Model</p>: Tern</div><div>new <span>year</span> 2019</div><li>Mileage</li>"
    facts = dom.page_facts(html, "listly")
    assert _pairs(facts["sibling_pairs"]) == [("brand", "Velda")]
    assert _pairs(facts["parent_pairs"]) == [("brand", "Velda"), ("model", "Tern")]


def test_nested_tables_keep_their_own_cells():
    html = "<table><tr><td>a<table><tr><td>b</td><td>c</td></tr></table></td><th>d</th></tr></table>"
    assert _pairs(dom.page_facts(html, "motorbay")["table_pairs"]) == [("a b c", "d"), ("b", "c")]


def test_cards_badge_and_views_of_the_class_layout(spark):
    html = """<h1>Orlis Pico</h1><span class="premium-badge"></span><div class=views-count>1,204 views</div><div class=price-amount>Rs 990,000</div>
      <div class=more-card><h3 class=more-card-title>Options</h3><i class=option-chip>Airbags</i><i class=option-chip>Sun <b>roof</b></i></div>
      <div class=more-card><h3 class=more-card-title>More Details</h3><div class=more-card-body>One owner.<br>No rust.</div></div>
      <div class=detail-row><i class=detail-label>Make</i><i class=detail-value>Orlis</i></div>"""
    row = _listing(spark, MOTORBAY + "orlis-pico-78", "motorbay", html)
    assert (row.options, row.description) == (["Airbags", "Sun roof"], "One owner. No rust.")
    assert (row.views, row.is_promoted, row.brand, row.price_lkr) == (1204, True, "Orlis", 990_000)
    plain = html.replace("premium-badge", "other").replace("option-chip", "x").replace('<i class=x>Airbags', '<i class=more-card-body>Airbags, Alarm')
    row = _listing(spark, MOTORBAY + "orlis-pico-79", "motorbay", plain)
    assert (row.options, row.is_promoted) == (["Airbags", "Alarm"], False)


def test_glued_labels_of_the_second_layout(spark):
    html = "<p>Make: Orlis Model: Pico YOM: 2012 Mileage (km): 88,000 Gear: Manual Fuel Type: Diesel Engine (cc): 1,300 Condition: Used</p>"
    row = _listing(spark, MOTORBAY + "orlis-pico-80", "motorbay", html)
    assert (row.brand, row.model, row.year, row.mileage_km, row.transmission, row.fuel_type, row.engine_cc) == ("Orlis", "Pico", 2012, 88_000, "Manual", "Diesel", 1300)


def test_a_page_that_breaks_the_reader_is_marked(spark):
    def broken(html, site=None):
        if html is None:
            return {"text": None}
        raise RuntimeError("broken page")
    import pyarrow as pa
    kept, pages.dom.page_facts = pages.dom.page_facts, broken
    try:
        batch = pa.RecordBatch.from_pylist([{"url": "u", "source_site": "listly", "html": "<p>"}])
        out = [r for b in pages._facts_batches([batch], ["url", "source_site"]) for r in b.to_pylist()]
    finally:
        pages.dom.page_facts = kept
    assert out[0]["failed"] and out[0]["url"] == "u"


def test_page_text_is_unchanged_by_compaction(spark, data_dir):
    selected = extract_jobs.detail_pages(spark, os.path.join(data_dir, "sf0.01"))
    compacted = selected.withColumn("html", crawl.strip_hidden(F.col("html")))
    plain = {r.url: r.text for r in pages.page_text(pages.page_facts(selected)).collect()}
    stripped = {r.url: r.text for r in pages.page_text(pages.page_facts(compacted)).collect()}
    assert plain == stripped and all("  " not in t and t == t.strip() for t in plain.values())


def test_facts_of_few_pages_are_held_at_a_time():
    # Made-up pages; the worker is given all of them in one batch.
    many = 3 * pages.PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pylist([{"url": f"u{i}", "source_site": "listly", "html": f"<p>page {i}</p>"} for i in range(many)])
    given = list(pages._facts_batches([batch], ["url", "source_site"]))
    assert max(b.num_rows for b in given) == pages.PAGES_AT_ONCE
    assert [(r["url"], r["text"]) for b in given for r in b.to_pylist()] == [(f"u{i}", f"page {i}") for i in range(many)]


@pytest.mark.parametrize("job", [
    "extract_sections",
    "extract_seller",
    "page_text",
    "export_listings",
])
def test_workers_are_given_few_bytes_of_pages_at_a_time(spark, tmp_path, job):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.createDataFrame([(LISTLY + "made-up", "listly", 200, AT, "<p>x</p>")], PAGE_FETCHES).write.parquet(str(tmp_path / "page_fetches.parquet"))
    try:
        spark.conf.unset(name)
        assert getattr(extract_jobs, job)(spark, str(tmp_path)).count() == 1
        assert int(spark.conf.get(name).rstrip("b")) <= pages.BATCH_BYTES
    finally:
        spark.conf.set(name, before)

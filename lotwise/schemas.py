"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The canonical listing, in export order.
LISTING = _struct(
    ("listing_id", S), ("source_site", S), ("url", S), ("scrape_timestamp", TS),
    ("ad_date", S), ("title", S), ("brand", S), ("model", S), ("trim", S),
    ("year", I), ("price_lkr", L), ("price_raw", S), ("is_negotiable", B),
    ("mileage_km", L), ("mileage_raw", S), ("fuel_type", S), ("transmission", S),
    ("engine_cc", L), ("body_type", S), ("condition", S), ("location", S),
    ("options", T.ArrayType(S)), ("description", S), ("seller_hash", S),
    ("is_dealer_guess", B), ("is_promoted", B), ("views", L),
    ("parse_warnings", T.ArrayType(S)),
)
LISTING_FIELDS = [f.name for f in LISTING.fields]

PAGE_FETCHES = _struct(("url", S), ("source_site", S), ("status", I),
                       ("fetched_at", TS), ("html", S))

INDEX_PAGES = _struct(("url", S), ("source_site", S), ("category", S), ("page", I),
                      ("status", I), ("fetched_at", TS), ("html", S), ("crawl_id", L))

FRONTIER = _struct(("url", S), ("source_site", S), ("body_type", S), ("discovered_at", TS))

FETCH_LOG = _struct(("run_id", L), ("seq", L), ("url", S), ("status", I),
                    ("retry_after", I), ("has_body", B), ("logged_at", TS),
                    ("source_site", S))

SITEMAPS = _struct(("sitemap_url", S), ("source_site", S), ("fetched_at", TS),
                   ("content", T.BinaryType()))

LABEL_PAIR = _struct(("step", I), ("label", S), ("value", S))
LABEL_BAGS = _struct(("url", S), ("source_site", S), ("fetched_at", TS),
                     ("pairs", T.ArrayType(LABEL_PAIR)))

VALUATION_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("brand", S), ("model", S), ("year", I),
    ("mileage_km", L), ("engine_cc", L), ("fuel_type", S), ("transmission", S),
    ("source_site", S), ("location", S),
)

# The 13-column modelling table, carried with its row id ``url``.
FEATURES = _struct(
    ("url", S), ("source_site", S), ("brand", S), ("model", S), ("year", I),
    ("vehicle_age", I), ("mileage_km", D), ("log_mileage", D), ("transmission", S),
    ("fuel_type", S), ("engine_cc", D), ("location", S), ("price_lkr", L),
    ("log_price", D),
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields if f.name != "url"]

NUMERIC_PREDICTORS = ["year", "vehicle_age", "mileage_km", "log_mileage", "engine_cc"]
CATEGORICAL_PREDICTORS = ["source_site", "brand", "model", "transmission", "fuel_type", "location"]
LABEL = "log_price"

TABLES = {
    "listings": LISTING,
    "page_fetches": PAGE_FETCHES,
    "index_pages": INDEX_PAGES,
    "frontier": FRONTIER,
    "fetch_log": FETCH_LOG,
    "sitemaps": SITEMAPS,
    "label_bags": LABEL_BAGS,
    "valuation_requests": VALUATION_REQUESTS,
}

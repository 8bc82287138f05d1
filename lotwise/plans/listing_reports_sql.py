"""Reference SQL (DuckDB dialect) for the listing jobs, used by the tests.

Each constant computes, over the raw tables registered under their own names,
what the job of the same name returns.  The statements share a chain of common
table expressions that restates the cleaning rules in plain SQL: latest row
per url, keep-first deduplication, bounds, vocabularies, derived features,
rare grouping and median imputation.
"""

# Unicode white space (Java's White_Space set plus U+001C..U+001F) as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}\x{1C}-\x{1F}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


# Rows tied on (scrape_timestamp, views, price_lkr) are ordered by every other
# column in export order, highest first, so the chosen row is deterministic.
_TIE_COLUMNS = ["listing_id", "source_site", "ad_date", "title", "brand", "model", "trim", "year",
                "price_raw", "is_negotiable", "mileage_km", "mileage_raw", "fuel_type",
                "transmission", "engine_cc", "body_type", "condition", "location", "options",
                "description", "seller_hash", "is_dealer_guess", "is_promoted", "parse_warnings"]



def current_cte(columns: list[str] | None = None) -> str:
    """Latest row per url; exact ties broken by the carried columns in export order."""
    tie = [c for c in _TIE_COLUMNS if columns is None or c in columns]
    extra = "".join(f", {c} DESC NULLS LAST" for c in tie)
    return f"""
current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scrape_timestamp DESC,
             views DESC NULLS LAST, price_lkr DESC NULLS LAST{extra}) AS _rn
    FROM listings) WHERE _rn = 1)"""


CURRENT = current_cte()
_FEATURE_INPUTS = ["url", "source_site", "brand", "model", "year", "mileage_km", "price_lkr",
                   "transmission", "fuel_type", "engine_cc", "location"]

DEDUPED = """
deduped AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT * REPLACE (nullif(brand, '') AS brand, nullif(model, '') AS model,
                      nullif(transmission, '') AS transmission, nullif(fuel_type, '') AS fuel_type),
           row_number() OVER (PARTITION BY nullif(brand, ''), nullif(model, ''), year, mileage_km,
                              price_lkr, nullif(transmission, ''), nullif(fuel_type, '')
                              ORDER BY CASE source_site WHEN 'listly' THEN 0 WHEN 'motorbay' THEN 1 ELSE 2 END,
                                       url) AS _rn
    FROM current) WHERE _rn = 1)"""

BOUNDED = """
bounded AS (
  SELECT * FROM deduped
  WHERE price_lkr BETWEEN 50000 AND 200000000 AND year BETWEEN 1950 AND 2026
    AND (mileage_km IS NULL OR mileage_km <= 9000000))"""

_TRANS = f"lower({_strip('transmission')})"
_FUEL = f"lower({_strip('fuel_type')})"

DERIVED = f"""
derived AS (
  SELECT * REPLACE (
      CASE WHEN {_TRANS} IN ('automatic', 'auto', 'a/t') THEN 'Automatic'
           WHEN {_TRANS} IN ('manual', 'm/t') THEN 'Manual'
           WHEN {_TRANS} = 'tiptronic' THEN 'Tiptronic' ELSE 'Other' END AS transmission,
      CASE WHEN {_FUEL} = 'petrol' THEN 'Petrol' WHEN {_FUEL} = 'diesel' THEN 'Diesel'
           WHEN {_FUEL} = 'hybrid' THEN 'Hybrid' WHEN {_FUEL} = 'electric' THEN 'Electric'
           ELSE 'Other' END AS fuel_type,
      nullif(location, '') AS location),
    CAST(2026 - year AS INTEGER) AS vehicle_age,
    ln(1 + price_lkr) AS log_price,
    ln(1 + mileage_km) AS log_mileage,
    nullif(upper({_strip('brand')}), '') AS _bkey,
    nullif(upper({_strip('model')}), '') AS _mkey
  FROM bounded)"""

GROUPED = f"""
_bcount AS (SELECT _bkey, count(*) AS n FROM derived WHERE _bkey IS NOT NULL GROUP BY _bkey),
_mcount AS (SELECT _mkey, count(*) AS n FROM derived WHERE _mkey IS NOT NULL GROUP BY _mkey),
grouped AS (
  SELECT d.* REPLACE (
      CASE WHEN b.n >= 5 THEN {_title('d._bkey')} ELSE 'Other' END AS brand,
      CASE WHEN m.n >= 8 THEN {_title('d._mkey')} ELSE 'Other' END AS model)
  FROM derived d LEFT JOIN _bcount b ON d._bkey = b._bkey LEFT JOIN _mcount m ON d._mkey = m._mkey)"""

FILLED = """
group_filled AS (
  SELECT * REPLACE (
      coalesce(CAST(mileage_km AS DOUBLE), median(CAST(mileage_km AS DOUBLE)) OVER (PARTITION BY year)) AS mileage_km,
      coalesce(CAST(engine_cc AS DOUBLE), median(CAST(engine_cc AS DOUBLE)) OVER (PARTITION BY brand, model)) AS engine_cc)
  FROM grouped),
filled AS (
  SELECT * REPLACE (
      coalesce(mileage_km, (SELECT median(mileage_km) FROM group_filled)) AS mileage_km,
      coalesce(engine_cc, (SELECT median(engine_cc) FROM group_filled)) AS engine_cc)
  FROM group_filled),
features AS (
  SELECT url, source_site, brand, model, year, vehicle_age, mileage_km, log_mileage, transmission,
         fuel_type, engine_cc, location, price_lkr, log_price FROM filled)"""

FEATURE_CHAIN = "WITH " + ",".join([current_cte(_FEATURE_INPUTS), DEDUPED, BOUNDED, DERIVED, GROUPED, FILLED])

CURRENT_LISTINGS = "WITH " + CURRENT + "\nSELECT * FROM current"

DEDUP_LISTINGS = ("WITH " + current_cte(["source_site", "brand", "model", "year", "mileage_km", "price_lkr",
                                          "transmission", "fuel_type"]) + "," + DEDUPED + """
SELECT url, source_site, brand, model, year, mileage_km, price_lkr, transmission, fuel_type FROM deduped""")

FILTER_BOUNDS = "WITH " + current_cte(["source_site", "price_lkr", "year", "mileage_km"]) + """
SELECT url, source_site, price_lkr, year, mileage_km FROM current
WHERE price_lkr BETWEEN 50000 AND 200000000 AND year BETWEEN 1950 AND 2026
  AND (mileage_km IS NULL OR mileage_km <= 9000000)"""

DERIVE_FEATURES = "WITH " + current_cte(["year", "price_lkr", "mileage_km"]) + """
SELECT url, CAST(2026 - year AS INTEGER) AS vehicle_age, ln(1 + price_lkr) AS log_price,
       ln(1 + mileage_km) AS log_mileage FROM current"""

BUILD_FEATURE_TABLE = FEATURE_CHAIN + "\nSELECT * FROM features"

MEAN_PRICE_BY_BRAND = FEATURE_CHAIN + """
SELECT brand, count(*) AS n, avg(CAST(price_lkr AS DOUBLE)) AS mean_price FROM features GROUP BY brand"""

PRICE_BY_YEAR = FEATURE_CHAIN + """
SELECT year, brand, count(*) AS n, min(price_lkr) AS min_price,
       median(CAST(price_lkr AS DOUBLE)) AS median_price, max(price_lkr) AS max_price
FROM features GROUP BY year, brand"""

NUMERIC_RANGES = FEATURE_CHAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM features"
    for c in ["year", "vehicle_age", "mileage_km", "log_mileage", "engine_cc", "price_lkr", "log_price"])

_CATEGORICAL = ["source_site", "brand", "model", "transmission", "fuel_type", "location"]

VALUE_COUNTS = FEATURE_CHAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM features "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in _CATEGORICAL)

DISTINCT_COUNTS = FEATURE_CHAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM features" for c in _CATEGORICAL)

WARNING_COUNTS = "WITH " + current_cte(["parse_warnings"]) + """
SELECT w AS warning, count(*) AS n FROM (SELECT unnest(parse_warnings) AS w FROM current)
WHERE w IS NOT NULL GROUP BY w"""

BOUNDS_VIOLATIONS = "WITH " + current_cte(["price_lkr", "mileage_km", "year"]) + """
SELECT count(*) AS rows, count_if(price_lkr < 50000) AS price_low,
       count_if(price_lkr > 200000000) AS price_high, count_if(mileage_km > 9000000) AS mileage_high,
       count_if(year < 1950 OR year > 2026) AS year_out FROM current"""

ATTRITION_FUNNEL = FEATURE_CHAIN + """,
counts AS (
  SELECT (SELECT count(*) FROM listings) AS n0, (SELECT count(*) FROM current) AS n1,
         (SELECT count(*) FROM deduped) AS n2, (SELECT count(*) FROM features) AS n3)
SELECT * FROM (
  SELECT 'raw' AS stage, n0 AS rows, 0 AS lost, 100.0 AS retention_pct FROM counts
  UNION ALL SELECT 'current', n1, n0 - n1, round_even(n1 * 100.0 / n0, 2) FROM counts
  UNION ALL SELECT 'deduplicated', n2, n1 - n2, round_even(n2 * 100.0 / n0, 2) FROM counts
  UNION ALL SELECT 'final', n3, n2 - n3, round_even(n3 * 100.0 / n0, 2) FROM counts)"""

NORMALIZE_DRIVETRAIN = "WITH " + current_cte(["transmission", "fuel_type"]) + f"""
SELECT url,
  CASE WHEN {_TRANS} IN ('automatic', 'auto', 'a/t') THEN 'Automatic'
       WHEN {_TRANS} IN ('manual', 'm/t') THEN 'Manual'
       WHEN {_TRANS} = 'tiptronic' THEN 'Tiptronic' ELSE 'Other' END AS transmission,
  CASE WHEN {_FUEL} = 'petrol' THEN 'Petrol' WHEN {_FUEL} = 'diesel' THEN 'Diesel'
       WHEN {_FUEL} = 'hybrid' THEN 'Hybrid' WHEN {_FUEL} = 'electric' THEN 'Electric'
       ELSE 'Other' END AS fuel_type
FROM current"""

_QUALITY_TEXT = ["brand", "model", "fuel_type", "transmission", "location", "seller_hash"]
_QUALITY = ["brand", "model", "year", "price_lkr", "mileage_km", "fuel_type", "transmission",
            "engine_cc", "location", "seller_hash"]


def _missing(c: str) -> str:
    if c in _QUALITY_TEXT:
        return f"count_if({c} IS NULL OR {_strip(c)} = '')"
    return f"count_if({c} IS NULL)"


_CHECKS = ([("rows", "count(*)"), ("price_low", "count_if(price_lkr < 50000)"),
            ("price_high", "count_if(price_lkr > 200000000)"),
            ("mileage_high", "count_if(mileage_km > 9000000)"),
            ("year_out", "count_if(year < 1950 OR year > 2026)")]
           + [(f"missing_{c}", _missing(c)) for c in _QUALITY])

DATA_QUALITY_REPORT = "WITH " + current_cte(["source_site", "price_lkr", "mileage_km", "year", *_QUALITY]) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", source_site, {expr} AS n FROM current GROUP BY source_site"
    for name, expr in _CHECKS)

SELLER_ACTIVITY = "WITH " + current_cte(["source_site", "seller_hash", "is_dealer_guess", "price_lkr"]) + """,
sellers AS (SELECT * FROM current WHERE seller_hash IS NOT NULL AND seller_hash <> ''),
site AS (SELECT source_site, count(*) AS n FROM current GROUP BY source_site)
SELECT s.source_site, s.seller_hash, count(*) AS listings, count(*) / any_value(site.n) AS share_of_site,
       avg(CAST(s.is_dealer_guess AS DOUBLE)) AS dealer_share, min(s.price_lkr) AS min_price,
       median(CAST(s.price_lkr AS DOUBLE)) AS median_price, max(s.price_lkr) AS max_price
FROM sellers s JOIN site USING (source_site)
GROUP BY s.source_site, s.seller_hash"""

PRICE_CHANGES = """
WITH first_rows AS (
  SELECT url, price_lkr, row_number() OVER (PARTITION BY url ORDER BY scrape_timestamp,
         price_lkr IS NULL, price_lkr) AS rn FROM listings),
latest_rows AS (
  SELECT url, price_lkr, row_number() OVER (PARTITION BY url ORDER BY scrape_timestamp DESC,
         views DESC NULLS LAST, price_lkr DESC NULLS LAST) AS rn FROM listings),
per_url AS (SELECT url, min(source_site) AS source_site, count(*) AS exports FROM listings GROUP BY url)
SELECT p.url, p.source_site, p.exports, f.price_lkr AS first_price, l.price_lkr AS latest_price,
       l.price_lkr - f.price_lkr AS price_change
FROM per_url p JOIN first_rows f ON f.url = p.url AND f.rn = 1
JOIN latest_rows l ON l.url = p.url AND l.rn = 1"""

_RARE_INPUTS = ["brand", "model", "year", "mileage_km", "engine_cc"]

_GROUPED_CURRENT = f"""
_g_keys AS (
  SELECT *, nullif(upper({_strip('brand')}), '') AS _bkey, nullif(upper({_strip('model')}), '') AS _mkey
  FROM current),
_g_bcount AS (SELECT _bkey, count(*) AS n FROM _g_keys WHERE _bkey IS NOT NULL GROUP BY _bkey),
_g_mcount AS (SELECT _mkey, count(*) AS n FROM _g_keys WHERE _mkey IS NOT NULL GROUP BY _mkey),
grouped_current AS (
  SELECT k.url, k.year, k.mileage_km, k.engine_cc,
         CASE WHEN b.n >= 5 THEN {_title('k._bkey')} ELSE 'Other' END AS brand_group,
         CASE WHEN m.n >= 8 THEN {_title('k._mkey')} ELSE 'Other' END AS model_group
  FROM _g_keys k LEFT JOIN _g_bcount b ON k._bkey = b._bkey LEFT JOIN _g_mcount m ON k._mkey = m._mkey),
group_filled_current AS (
  SELECT url,
    coalesce(CAST(mileage_km AS DOUBLE), median(CAST(mileage_km AS DOUBLE)) OVER (PARTITION BY year)) AS mileage_km,
    coalesce(CAST(engine_cc AS DOUBLE), median(CAST(engine_cc AS DOUBLE)) OVER (PARTITION BY brand_group, model_group)) AS engine_cc
  FROM grouped_current)"""

GROUP_RARE = ("WITH " + current_cte(["brand", "model"]) + "," + _GROUPED_CURRENT
              + "\nSELECT url, brand_group, model_group FROM grouped_current")
IMPUTE_GROUP_MEDIAN = ("WITH " + current_cte(_RARE_INPUTS) + "," + _GROUPED_CURRENT
                       + "\nSELECT url, mileage_km, engine_cc FROM group_filled_current")
IMPUTE_GLOBAL_MEDIAN = ("WITH " + current_cte(_RARE_INPUTS) + "," + _GROUPED_CURRENT + """
SELECT url, coalesce(mileage_km, (SELECT median(mileage_km) FROM group_filled_current)) AS mileage_km,
       coalesce(engine_cc, (SELECT median(engine_cc) FROM group_filled_current)) AS engine_cc
FROM group_filled_current""")


def _collapse(c: str) -> str:
    return f"coalesce(trim(regexp_replace({c}, '{_WS}+', ' ', 'g')), '')"


NORMALIZE_TEXT = ("WITH " + current_cte(["title", "description", "location"]) + "\nSELECT url, "
                  + ", ".join(f"{_collapse(c)} AS {c}" for c in ["title", "description", "location"])
                  + " FROM current")

FLAG_MILEAGE = "WITH " + current_cte(["mileage_km", "year", "condition"]) + """
SELECT url, CASE
  WHEN mileage_km IS NULL OR year IS NULL THEN NULL
  WHEN greatest(2026 - year, 0) <= 1 THEN NULL
  WHEN contains(lower(coalesce(condition, '')), 'brand new')
       OR contains(lower(coalesce(condition, '')), 'unregistered') THEN NULL
  WHEN mileage_km < 1000 AND greatest(2026 - year, 0) >= 3 THEN 'mileage_implausibly_low'
  WHEN mileage_km > 1000000 THEN 'mileage_implausibly_high' END AS mileage_flag
FROM current"""

_LISTING_FIELDS = ["listing_id", "source_site", "url", "scrape_timestamp", "ad_date", "title", "brand",
                   "model", "trim", "year", "price_lkr", "price_raw", "is_negotiable", "mileage_km",
                   "mileage_raw", "fuel_type", "transmission", "engine_cc", "body_type", "condition",
                   "location", "options", "description", "seller_hash", "is_dealer_guess",
                   "is_promoted", "views", "parse_warnings"]
_TEXT_FIELDS = {"listing_id", "source_site", "url", "ad_date", "title", "brand", "model", "trim",
                "price_raw", "mileage_raw", "fuel_type", "transmission", "body_type", "condition",
                "location", "description", "seller_hash"}
_LIST_FIELDS = {"options", "parse_warnings"}


def _field_missing(c: str) -> str:
    if c in _TEXT_FIELDS:
        return f"count_if({c} IS NULL OR {c} = '')"
    if c in _LIST_FIELDS:
        return f"count_if({c} IS NULL OR len({c}) = 0)"
    return f"count_if({c} IS NULL)"


_OPTIONAL = {"options", "description", "trim", "parse_warnings"}

FIELD_COVERAGE = "WITH " + CURRENT + "\n" + "\nUNION ALL\n".join(
    f"SELECT source_site, '{c}' AS field, count(*) AS rows, {_field_missing(c)} AS missing, "
    f"(source_site = 'listly' AND {str(c in _OPTIONAL).lower()}) AS optional FROM current GROUP BY source_site"
    for c in _LISTING_FIELDS)

_FEATURE_ALL = ["source_site", "brand", "model", "year", "vehicle_age", "mileage_km", "log_mileage",
                "transmission", "fuel_type", "engine_cc", "location", "price_lkr", "log_price"]

MISSING_COUNTS = FEATURE_CHAIN + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'before' AS stage, '{c}' AS column_name, count_if({c} IS NULL) AS n_null FROM grouped"
     for c in _FEATURE_ALL]
    + [f"SELECT 'after', '{c}', count_if({c} IS NULL) FROM features" for c in _FEATURE_ALL])

PRICE_DISTRIBUTION = FEATURE_CHAIN + """,
stats AS (SELECT count(*) AS n_total, min(price_lkr)::DOUBLE AS lo, max(price_lkr)::DOUBLE AS hi,
                 stddev_samp(price_lkr) AS s FROM features),
shaped AS (SELECT *, (hi - lo) / 30 AS width, s * pow(n_total::DOUBLE, -0.2) AS h FROM stats),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 31)),
assigned AS (
  SELECT CASE WHEN width > 0 THEN least(floor((price_lkr - lo) / width) + 1, 30) ELSE 1 END::INTEGER AS bin,
         count(*) AS n
  FROM features, shaped GROUP BY 1),
density AS (
  SELECT b.bin, sum(exp(-0.5 * pow(((sh.lo + (b.bin - 0.5) * sh.width) - f.price_lkr) / sh.h, 2)))
         / sqrt(2 * pi()) / (sh.n_total * sh.h) AS density
  FROM bins b, shaped sh, features f GROUP BY b.bin, sh.n_total, sh.h)
SELECT b.bin, sh.lo + (b.bin - 1) * sh.width AS lower, sh.lo + (b.bin - 1) * sh.width + sh.width AS upper,
       coalesce(a.n, 0) AS n, d.density
FROM bins b CROSS JOIN shaped sh LEFT JOIN assigned a USING (bin) LEFT JOIN density d USING (bin)"""


def _plain(expr: str) -> str:
    return f"lower(trim(regexp_replace(coalesce({expr}, ''), '{_WS}+', ' ', 'g'), ' '))"


RECONCILE_LOCATIONS = f"""WITH {current_cte(["source_site", "location"])},
texts AS (SELECT url, source_site, {_plain('location')} AS text FROM current),
split AS (
  SELECT url, source_site, nullif(trim(CASE WHEN source_site = 'listly' THEN regexp_replace(text, ',[^,]*$', '') ELSE text END, ' '), '') AS town,
         CASE WHEN source_site = 'listly' AND contains(text, ',') THEN nullif(trim(string_split(text, ',')[-1], ' '), '') END AS stated
  FROM texts),
usual AS (
  SELECT town, stated AS district FROM split WHERE source_site = 'listly' AND town IS NOT NULL AND stated IS NOT NULL
  GROUP BY town, stated QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, stated) = 1)
SELECT url, source_site, town, coalesce(stated, district) AS district,
       CASE WHEN stated IS NOT NULL THEN 'stated' WHEN district IS NOT NULL THEN 'inferred' END AS district_source
FROM split LEFT JOIN usual USING (town)"""

_CHARACTERISTICS = ["brand", "model", "year", "condition", "fuel_type", "transmission", "is_dealer_guess"]
PRICE_MISSINGNESS = f"""WITH {current_cte(["source_site", *_CHARACTERISTICS])},
each AS ({" UNION ALL ".join(f"SELECT source_site, '{c}' AS characteristic, {_plain(f'CAST({c} AS VARCHAR)')} AS value, price_lkr FROM current" for c in _CHARACTERISTICS)}),
counts AS (SELECT source_site, characteristic, value, count(*) AS ads, count(*) - count(price_lkr) AS unpriced FROM each GROUP BY ALL),
shares AS (SELECT source_site, (count(*) - count(price_lkr)) / count(*) AS s FROM current GROUP BY ALL)
SELECT source_site, characteristic, value, ads, unpriced, ads * s AS expected,
       CASE WHEN s > 0 AND s < 1 THEN sum((unpriced - ads * s) ** 2 / (ads * s * (1 - s))) OVER test END AS chi_square,
       count(*) OVER test - 1 AS degrees
FROM counts JOIN shares USING (source_site) WINDOW test AS (PARTITION BY source_site, characteristic)"""

"""Reference SQL (DuckDB dialect) for crawl and label-parsing jobs, used by the tests."""

from lotwise.functions.parsing import _DIGITS_FROM, _DIGITS_TO

_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}\x{1C}-\x{1F}]"

FRONTIER = """
frontier_merged AS (
  SELECT url, source_site, body_type, discovered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY discovered_at, body_type = '', body_type,
                                 source_site) AS rn
    FROM frontier) WHERE rn = 1)"""

PAGE_STORE = """
page_store AS (
  SELECT url, source_site, status, fetched_at, CASE WHEN status IN (429, 0) THEN NULL ELSE html END AS html
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC,
             length(html) DESC NULLS LAST,
             CASE WHEN status IN (429, 0) THEN NULL ELSE html END DESC NULLS LAST,
             source_site DESC NULLS LAST) AS rn
    FROM page_fetches) WHERE rn = 1)"""

PENDING = FRONTIER + "," + PAGE_STORE + """,
pending AS (
  SELECT f.url, f.source_site, p.status AS last_status, (p.status IS NULL OR p.status <> 200) AS pending
  FROM frontier_merged f LEFT JOIN page_store p USING (url))"""

MERGE_FRONTIER = "WITH " + FRONTIER + "\nSELECT * FROM frontier_merged"
UPSERT_PAGES = "WITH " + PAGE_STORE + "\nSELECT * FROM page_store"
PENDING_URLS = "WITH " + PENDING + "\nSELECT * FROM pending"

SELECT_DETAIL_PAGES = "WITH " + FRONTIER + "," + PAGE_STORE + """
SELECT p.url, p.source_site, coalesce(f.body_type, '') AS body_type, p.html
FROM page_store p LEFT JOIN frontier_merged f USING (url)
WHERE p.status = 200 AND ((p.source_site = 'listly' AND lower(p.url) LIKE '%/en/ad/%')
                          OR (p.source_site = 'motorbay' AND lower(p.url) LIKE '%/buy/%'))"""

_FETCHES = """
fetches AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, seq) AS rn FROM fetch_log) WHERE rn = 1)"""

_OK = "(status = 200 AND (source_site <> 'motorbay' OR coalesce(has_body, false)))"

FETCH_SUMMARY = "WITH " + PENDING + "," + _FETCHES + f""",
counts AS (
  SELECT source_site, count_if({_OK}) AS ok, count_if(status = 429) AS throttled,
         count_if(NOT {_OK} AND status <> 429) AS failed
  FROM fetches GROUP BY source_site),
outstanding AS (SELECT source_site, count_if(pending) AS outstanding FROM pending GROUP BY source_site)
SELECT source_site, coalesce(ok, 0) AS ok, coalesce(throttled, 0) AS throttled,
       coalesce(failed, 0) AS failed, coalesce(outstanding, 0) AS outstanding
FROM counts FULL JOIN outstanding USING (source_site)"""

STREAKS = _FETCHES + """,
_grouped AS (
  SELECT *, sum(CASE WHEN status = 429 THEN 0 ELSE 1 END) OVER (PARTITION BY run_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM fetches),
streaks AS (
  SELECT *, CASE WHEN status = 429 THEN
           CAST(count_if(status = 429) OVER (PARTITION BY run_id, g ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
         ELSE 0 END AS streak FROM _grouped)"""

THROTTLE_STREAKS = "WITH " + STREAKS + """
SELECT run_id, seq, status, streak, streak >= 5 AS long_streak, coalesce(retry_after > 900, false) AS hard_limit
FROM streaks"""

CRAWL_HEALTH_REPORT = "WITH " + STREAKS + f"""
SELECT run_id, min(source_site) AS source_site, count(*) AS requests, count_if({_OK}) AS ok,
       count_if(status = 429) AS throttled, count_if(NOT {_OK} AND status <> 429) AS failed,
       CAST(max(streak) AS BIGINT) AS longest_streak, count_if(streak = 5) AS streaks_5,
       coalesce(bool_or(retry_after > 900), false) AS hard_limit,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM streaks GROUP BY run_id"""

EXTRACT_LISTING_ID = "WITH " + FRONTIER + r""",
parts AS (
  SELECT url, source_site,
         regexp_extract(regexp_replace(url, '[?#].*$', ''), '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
  FROM frontier_merged),
pieces AS (
  SELECT url, source_site, regexp_extract(path, '([^/]+)/*$', 1) AS last_segment,
         regexp_extract(path, '([0-9]+)$', 1) AS digits FROM parts)
SELECT url, source_site,
  CASE WHEN source_site = 'motorbay' THEN
    CASE WHEN digits <> '' THEN digits
         WHEN contains(last_segment, '-') THEN regexp_extract(last_segment, '([^-]*)$', 1)
         ELSE last_segment END
  ELSE last_segment END AS listing_id
FROM pieces"""


def _label_values(keys: list[str]) -> str:
    key = (f"regexp_replace(regexp_replace(regexp_replace(lower(p.label), '^{_WS}+|{_WS}+$', '', 'g'), "
           f"':$', ''), '^{_WS}+|{_WS}+$', '', 'g')")
    listed = ", ".join(f"'{k}'" for k in keys)
    return (f"values AS (SELECT DISTINCT p.value AS raw FROM (SELECT unnest(pairs) AS p FROM label_bags) "
            f"WHERE {key} IN ({listed}))")


def _digits(expr: str) -> str:
    return f"regexp_replace(translate({expr}, '{_DIGITS_FROM}', '{_DIGITS_TO}'), '[^0-9]', '', 'g')"


NORMALIZE_MILEAGE = "WITH " + _label_values(["mileage", "mileage (km)"]) + f""",
heads AS (
  SELECT raw, CASE WHEN contains(lower(raw), 'km') AND contains(raw, 'km')
                   THEN split_part(raw, 'km', 1) ELSE raw END AS head FROM values)
SELECT raw, CASE WHEN raw IS NULL OR raw = '' OR {_digits('head')} = '' THEN NULL
                 ELSE TRY_CAST({_digits('head')} AS BIGINT) END AS mileage_km
FROM heads"""

NORMALIZE_INTEGERS = "WITH " + _label_values(["year", "year of manufacture", "model year", "yom"]) + f""",
parsed AS (SELECT raw, CASE WHEN {_digits('raw')} = '' THEN NULL ELSE TRY_CAST({_digits('raw')} AS BIGINT) END AS v
           FROM values)
SELECT raw, CASE WHEN v BETWEEN 1900 AND 2100 THEN CAST(v AS INTEGER) END AS year FROM parsed"""

_CONDITION_KEY = f"lower(trim(regexp_replace(raw, '{_WS}+', ' ', 'g')))"

NORMALIZE_CONDITION = "WITH " + _label_values(["condition"]) + f""",
keyed AS (SELECT raw, {_CONDITION_KEY} AS k FROM values)
SELECT raw, CASE
  WHEN k IN ('registered (used)', 'registered', 'used') THEN 'used'
  WHEN k IN ('unregistered (recondition)', 'unregistered', 'recondition', 'reconditioned') THEN 'reconditioned'
  WHEN k IN ('brand new', 'new') THEN 'new'
  WHEN k = 'antique' THEN 'antique'
  WHEN k = 'import' THEN 'import'
  ELSE coalesce(k, '') END AS condition
FROM keyed"""

"""Reference SQL (DuckDB dialect) for the valuation jobs, used by the tests."""

from lotwise.plans.listing_reports_sql import FEATURE_CHAIN

PREPARED = """
prepared AS (
  SELECT request_id, brand, year, CAST(greatest(0, 2026 - year) AS INTEGER) AS vehicle_age,
         mileage_km, engine_cc, fuel_type, transmission, source_site, location,
         (year NOT BETWEEN 1980 AND 2026 OR engine_cc NOT BETWEEN 600 AND 6000
          OR mileage_km NOT BETWEEN 0 AND 600000) AS out_of_range
  FROM (SELECT request_id, upper(coalesce(brand, 'OTHER')) AS brand,
               CAST(coalesce(year, 2020) AS INTEGER) AS year,
               CAST(coalesce(mileage_km, 0) AS DOUBLE) AS mileage_km,
               CAST(coalesce(engine_cc, 1500) AS DOUBLE) AS engine_cc,
               lower(coalesce(fuel_type, 'Petrol')) AS fuel_type,
               lower(coalesce(transmission, 'Automatic')) AS transmission,
               lower(coalesce(source_site, 'listly')) AS source_site,
               upper(coalesce(location, 'Other')) AS location
        FROM valuation_requests))"""


def _age_band(c: str) -> str:
    return (f"CASE WHEN {c} > -1 AND {c} <= 3 THEN 'new' WHEN {c} > 3 AND {c} <= 8 THEN 'young' "
            f"WHEN {c} > 8 AND {c} <= 15 THEN 'mid' WHEN {c} > 15 AND {c} <= 25 THEN 'old' "
            f"WHEN {c} > 25 AND {c} <= 100 THEN 'very_old' END")


def _mileage_band(c: str) -> str:
    return (f"CASE WHEN {c} > -1 AND {c} <= 50000 THEN 'low' WHEN {c} > 50000 AND {c} <= 100000 THEN 'med1' "
            f"WHEN {c} > 100000 AND {c} <= 250000 THEN 'med2' WHEN {c} > 250000 AND {c} <= 500000 THEN 'med3' "
            f"WHEN {c} > 500000 AND {c} <= 1000000 THEN 'med4' "
            f"WHEN {c} > 1000000 AND {c} <= 10000000 THEN 'high' END")


BANDS = f"""
bands AS (
  SELECT request_id, {_age_band('vehicle_age')} AS age_band, {_mileage_band('mileage_km')} AS mileage_band
  FROM prepared)"""

MEDIANS = f"""
_long AS (
  SELECT 'brand' AS dimension, coalesce(upper(brand), 'OTHER') AS band, log_price FROM features
  UNION ALL SELECT 'age', {_age_band('vehicle_age')}, log_price FROM features
  UNION ALL SELECT 'mileage', {_mileage_band('mileage_km')}, log_price FROM features),
_band_medians AS (
  SELECT dimension, band, median(log_price) AS median_log, count(*) AS rows
  FROM _long WHERE band IS NOT NULL GROUP BY dimension, band),
medians AS (
  SELECT * FROM _band_medians
  UNION ALL
  SELECT dimension, '*', median(median_log), CAST(sum(rows) AS BIGINT) FROM _band_medians GROUP BY dimension)"""

ADJUSTED = """
adjusted AS (
  SELECT request_id,
    (CASE WHEN fuel_type IN ('hybrid', 'electric') THEN 0.08 ELSE 0 END
     + CASE WHEN transmission = 'automatic' THEN 0.03 ELSE 0 END
     + CASE WHEN lower(location) LIKE '%colombo%' OR lower(location) LIKE '%gampaha%' THEN 0.04 ELSE 0 END
     + CASE WHEN source_site IN ('motorbay', 'motorbay.com') THEN 0.01 ELSE 0 END
     + CASE WHEN engine_cc >= 2500 THEN 0.03 ELSE 0 END
     + CASE WHEN mileage_km > 100000 THEN -0.04 ELSE 0 END
     + CASE WHEN year >= 2024 THEN 0.06 ELSE 0 END
     + CASE WHEN vehicle_age <= 2 THEN 0.10 ELSE 0 END)::DOUBLE AS adjustment
  FROM prepared)"""

BASELINE = """
baseline AS (
  SELECT p.request_id,
    coalesce(mb.median_log, (SELECT median_log FROM medians WHERE dimension = 'brand' AND band = '*'))
    + coalesce(ma.median_log - (SELECT median_log FROM medians WHERE dimension = 'age' AND band = '*'), 0)
    + coalesce(mm.median_log - (SELECT median_log FROM medians WHERE dimension = 'mileage' AND band = '*'), 0)
      AS baseline_log
  FROM prepared p JOIN bands b USING (request_id)
  LEFT JOIN medians mb ON mb.dimension = 'brand' AND mb.band = p.brand
  LEFT JOIN medians ma ON ma.dimension = 'age' AND ma.band = b.age_band
  LEFT JOIN medians mm ON mm.dimension = 'mileage' AND mm.band = b.mileage_band)"""

PREPARE_REQUESTS = "WITH " + PREPARED + "\nSELECT * FROM prepared"
ASSIGN_BANDS = "WITH " + PREPARED + "," + BANDS + "\nSELECT * FROM bands"
ADJUST_VALUE = "WITH " + PREPARED + "," + ADJUSTED + "\nSELECT * FROM adjusted"
FIT_MARKET_MEDIANS = FEATURE_CHAIN + "," + MEDIANS + "\nSELECT * FROM medians"
BASELINE_VALUE = (FEATURE_CHAIN + "," + MEDIANS + "," + PREPARED + "," + BANDS + "," + BASELINE
                  + "\nSELECT * FROM baseline")
VALUE_REQUESTS = (FEATURE_CHAIN + "," + MEDIANS + "," + PREPARED + "," + BANDS + "," + BASELINE + ","
                  + ADJUSTED + """
SELECT p.request_id, p.out_of_range, b.baseline_log + a.adjustment AS log_value,
       exp(b.baseline_log + a.adjustment) - 1 AS value_lkr
FROM prepared p JOIN baseline b USING (request_id) JOIN adjusted a USING (request_id)""")

UNDERPRICED_ADS = (FEATURE_CHAIN + "," + MEDIANS + "," + PREPARED.replace("FROM valuation_requests", "FROM (SELECT url AS request_id, * FROM features)")
                   + "," + BANDS + "," + BASELINE + "," + ADJUSTED + """,
valued AS (
  SELECT f.url, f.brand, f.model, f.price_lkr, exp(b.baseline_log + a.adjustment) - 1 AS value_lkr
  FROM features f JOIN baseline b ON b.request_id = f.url JOIN adjusted a ON a.request_id = f.url)
SELECT *, (value_lkr - price_lkr) / value_lkr * 100 AS discount_pct FROM valued WHERE price_lkr < value_lkr""")

"""Laws of the listing merges: idempotent, independent of input order and partitioning."""

import os

from lotwise.operators import listings as ops
from lotwise.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_and_dedup_are_idempotent_and_order_free(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "listings")
    current = ops.current_listings(raw)
    assert _rows(ops.current_listings(current.unionByName(raw))) == _rows(current)
    assert _rows(ops.current_listings(raw.repartition(5).orderBy("views"))) == _rows(current)
    assert current.select("url").distinct().count() == current.count()
    deduped = ops.dedup_listings(current)
    assert _rows(ops.dedup_listings(deduped)) == _rows(deduped)
    assert _rows(ops.dedup_listings(current.repartition(3))) == _rows(deduped)


def test_missing_table_reads_empty(spark, tmp_path):
    df = read_table(spark, str(tmp_path), "frontier", missing_ok=True)
    assert df.count() == 0 and df.columns == ["url", "source_site", "body_type", "discovered_at"]


def test_published_features_follow_their_inputs(spark, data_dir, tmp_path):
    from lotwise.plans import listing_reports
    root = str(tmp_path / "data")
    source = read_table(spark, os.path.join(data_dir, "sf0.001"), "listings")
    source.write.parquet(os.path.join(root, "listings.parquet"))
    first = listing_reports.load_features(spark, root)
    again = listing_reports.load_features(spark, root)
    assert first.inputFiles() == again.inputFiles()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, ops.build_feature_table(
        ops.current_listings(source, ops.FEATURE_INPUTS)).collect()))
    source.limit(100).write.mode("overwrite").parquet(os.path.join(root, "listings.parquet"))
    changed = listing_reports.load_features(spark, root)
    assert changed.inputFiles() != first.inputFiles() and changed.count() < first.count()


def test_rare_groups_of_odd_spellings(spark):
    """Spellings count together whatever their case and outer spaces; missing and empty ones are Other; repeated rows all stay."""
    rows = [("a", "KIA", "Rio"), ("a", "KIA", "Rio"), ("b", " kia ", "RIO"), ("c", "Kia", None), ("d", "Seat", "rio "),
            ("e", None, "Ibiza"), ("f", "", ""), ("g", None, None), ("h", "  ", "Rio")]
    ads = spark.createDataFrame(rows, "url string, brand string, model string")
    assert _rows(ops.group_rare(ads, 4, 5)) == sorted([
        ("a", "Kia", "Rio"), ("a", "Kia", "Rio"), ("b", "Kia", "Rio"), ("c", "Kia", "Other"), ("d", "Other", "Rio"),
        ("e", "Other", "Other"), ("f", "Other", "Other"), ("g", "Other", "Other"), ("h", "Other", "Rio")])
    assert ops.group_rare(ads, suffix="_group").columns == ["url", "brand", "model", "brand_group", "model_group"]
    learned = ops.group_rare(ads.where("url IN ('d', 'e')"), 4, 5, counted_on=ads)
    assert _rows(learned) == [("d", "Other", "Rio"), ("e", "Other", "Other")]
    assert _rows(ops.group_rare(ads.where("url = 'd'"), 1, 1, counted_on=ads.where("url = 'a'"))) == [("d", "Other", "Rio")]
    assert ops.group_rare(ads.limit(0)).count() == 0


def test_group_medians_fill_odd_rows(spark):
    """Missing years, brands and models are groups of their own; a group without a known value stays empty; repeated rows all count."""
    rows = [("a", 2010, 10, "Kia", None, 1000), ("a", 2010, 10, "Kia", None, 1000), ("b", 2010, 40, "Kia", None, 2000),
            ("c", 2010, None, "Kia", None, None), ("d", None, 7, None, None, 900), ("e", None, None, None, None, None),
            ("f", 1999, None, "Seat", "Rio", None)]
    filled = ops.impute_group_median(spark.createDataFrame(rows, "url string, year int, mileage_km long, brand string, model string, engine_cc long"))
    assert sorted((r["url"], r["mileage_km"], r["engine_cc"]) for r in filled.where("url <> 'f'").collect()) == [
        ("a", 10.0, 1000.0), ("a", 10.0, 1000.0), ("b", 40.0, 2000.0), ("c", 10.0, 1000.0), ("d", 7.0, 900.0), ("e", 7.0, 900.0)]
    assert filled.where("url = 'f' AND mileage_km IS NULL AND engine_cc IS NULL").count() == 1

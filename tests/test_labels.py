"""Field resolution over label bags: aliases, step gating and first-pair-wins."""

import datetime as dt

from lotwise.operators.labels import resolve_fields

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "url string, source_site string, fetched_at timestamp_ntz, pairs array<struct<step:int,label:string,value:string>>"


def _resolve(spark, rows):
    out = resolve_fields(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r.url, r.field): (r.value, r.step) for r in out}


def test_first_pair_wins_and_labels_as_values_are_dropped(spark):
    bag = [(1, "Brand:", "Model"), (1, "Brand:", " Toyoka "), (1, "brand", "Other"), (1, "Model", ""),
           (2, "MODEL :", "Axiom"), (3, "Year of Manufacture", "2015"), (1, "Colour", "Red")]
    got = _resolve(spark, [("u", "listly", T0, bag)])
    assert got == {("u", "brand"): ("Toyoka", 1), ("u", "model"): ("Axiom", 2), ("u", "year"): ("2015", 3)}


def test_later_steps_count_only_while_few_fields_known(spark):
    bag = [(0, "Make", "Kiora"), (0, "Model", "Pikanto"), (0, "Year", "2017"), (0, "Gear", "Manual"),
           (1, "Mileage", "10 km"), (3, "Price", "Rs 1")]
    got = _resolve(spark, [("b", "motorbay", T0, bag)])
    assert ("b", "mileage") not in got and got[("b", "transmission")] == ("Manual", 0)
    fewer = _resolve(spark, [("c", "motorbay", T0, bag[:3] + bag[4:])])
    assert fewer[("c", "mileage")] == ("10 km", 1) and ("c", "price") not in fewer

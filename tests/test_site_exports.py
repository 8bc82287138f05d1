"""Exports of several sites become one table whatever their files look like (all ads are invented)."""

import pytest

from lotwise.plans.listing_reports import combine_site_exports
from lotwise.schemas import LISTING_FIELDS

A = '''URL , Title,price_lkr,listing_id,source_site,shade
u1,"a, ""b""
 c ",100,1,listly,red
u2,,,2,listly,blue
'''
B = '''source_site,listing_id,price_lkr,url,views
listly,3,300,u3,7
listly,3,300,u3,7
'''
C = '''listing_id,source_site,url,price_lkr,options
9,motorbay,u9,900,abs|air bag
'''


def _write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_columns_are_matched_by_each_files_own_header(spark, tmp_path):
    (tmp_path / "c.csv").write_text(C)
    first, second = _write(tmp_path / "listly", part0=A, part1=B), str(tmp_path / "c.csv")
    got = combine_site_exports(spark, [first, second])
    assert got.columns == ["source_rank", *LISTING_FIELDS]
    rows = got.select("source_rank", "listing_id", "source_site", "url", "title", "price_lkr", "views", "options", "year")
    expected = [(1, "1", "listly", "u1", 'a, "b"\n c ', 100, None, None, None), (1, "2", "listly", "u2", None, None, None, None, None),
                (1, "3", "listly", "u3", None, 300, 7, None, None), (1, "3", "listly", "u3", None, 300, 7, None, None),
                (2, "9", "motorbay", "u9", None, 900, None, "abs|air bag", None)]
    assert sorted(map(tuple, rows.collect())) == expected
    assert sorted(map(tuple, combine_site_exports(spark, [second, first]).select(rows.columns).collect())) == expected


@pytest.mark.parametrize("text, said", [(C.replace("price_lkr", "price"), "lacks required columns: ['price_lkr']"), (C.replace("options", " URL"), "more than once: ['url']"), ("", "is empty")])
def test_exports_that_cannot_be_matched_are_refused(spark, tmp_path, text, said):
    with pytest.raises(ValueError) as error:
        combine_site_exports(spark, [_write(tmp_path / "site", good=C, bad=text) if text else _write(tmp_path / "site", bad=text)])
    assert said in str(error.value)


def test_a_missing_export_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no export"):
        combine_site_exports(spark, [str(tmp_path / "none")])

"""A small made-up catalogue export run end to end through the CSV reader and
the analysis job, with results worked out by hand."""

import csv
import glob
import math

import pytest

from reelkit.plans import catalogue_jobs
from reelkit.sources.csv import read_csv
from reelkit.sources.tables import MOVIE_SCHEMA

# Made-up rows: a quoted field with a comma, doubled quotes and a line break;
# an empty original title; a fractional year; repeated, trailing and
# placeholder tags; years outside 1900..2030; and one missing value of each
# kind in rows 8 to 12 (id, title, year, NaN score, rating count).
EXPORT = '''movie_id,title,original_title,year,rating_score,rating_count,collect_count,genres,countries,directors,summary
1,山河,River,1994.0,9.5,1000,2000,剧情/犯罪,美国,D1,"A sign says ""go"", then
the road ends."
2,Bravo,,1994.0,9.0,800,900,剧情 / 爱情,美国 / 法国,D2,s
3,Cedar,C,1994.9,8.0,800,,剧情/剧情,美国,,
4,Delta,D,2001.0,8.0,800,50,剧情/,美国,D4,s
5,Ember,E,1899.0,7.0,10,5,,法国,D5,s
6,NA,F,2030.0,0.0,0,0,Unknown/喜剧,,D6,s
7,Grove,G,2031.0,6.5,20,1,Unknown,日本,D7,s
,Heron,H,2000.0,7.0,1,1,剧情,美国,D8,s
9,"",I,2000.0,7.0,1,1,剧情,美国,D9,s
10,Jade,J,,7.0,1,1,剧情,美国,D10,s
11,Kite,K,2000.0,NaN,1,1,剧情,美国,D11,s
12,Lark,L,2000.0,7.0,,1,剧情,美国,D12,s
'''


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    src = base / "movies.csv"
    src.write_text(EXPORT, encoding="utf-8")
    raw = read_csv(spark, str(src), MOVIE_SCHEMA)
    out = str(base / "out")
    cleaned = catalogue_jobs.analyse_catalogue(raw, out)
    return raw, cleaned, out


def _report(out, name):
    files = glob.glob(f"{out}/{name}/*.csv")
    with open(files[0], encoding="utf-8", newline="") as fh:
        return list(csv.DictReader(fh))


def test_reads_quoted_multiline_fields(analysed):
    raw, _, _ = analysed
    rows = {r.movie_id: r for r in raw.collect()}
    assert len(raw.collect()) == 12
    assert rows[1].summary == 'A sign says "go", then\nthe road ends.'
    assert math.isnan(rows[11].rating_score)


def test_audit_and_missing_profile(analysed):
    _, cleaned, out = analysed
    audit = _report(out, "profiles/audit")[0]
    assert (audit["rows_before"], audit["rows_after"], audit["rows_removed"]) == ("12", "7", "5")
    raw_missing = [r for r in _report(out, "profiles/missing") if r["stage"] == "raw"]
    assert len(raw_missing) == 11 and all(r["missing"] == "1" for r in raw_missing)
    assert sorted(r.movie_id for r in cleaned.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_genre_report(analysed):
    _, _, out = analysed
    rows = _report(out, "reports/genre_top15")
    assert [(r["genre"], r["movie_count"], r["avg_rating"], r["avg_rating_count"])
            for r in rows] == [("剧情", "5", "8.5000", "840.0000")]


def test_yearly_trend_truncates_years(analysed):
    _, _, out = analysed
    rows = _report(out, "reports/yearly_trend")
    assert [(r["year"], r["movie_count"], r["avg_rating"], r["avg_rating_count"])
            for r in rows] == [("1994", "3", "8.8300", "867.0000")]


def test_popular_and_country_reports(analysed):
    _, _, out = analysed
    assert [r["movie_id"] for r in _report(out, "reports/popular_top10")] == \
        ["1", "2", "3", "4", "7", "5", "6"]
    top3 = [(r["country"], r["movie_id"]) for r in _report(out, "reports/country_top3")]
    assert top3 == [("日本", "7"), ("法国", "2"), ("法国", "5"),
                    ("美国", "1"), ("美国", "2"), ("美国", "3")]

"""Listing jobs: profiling, cleaning, CSV parsing and CSV round trips."""

from __future__ import annotations

import csv
import glob
import io
import math
import os
import tempfile

import pytest
from compare import assert_same_rows, plain_rows, spark_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.missing import MISSING_TOKENS
from kirana.functions.sketch import approx_count_distinct
from kirana.functions.text import parse_currency
from kirana.operators import clean
from kirana.plans import listings as jobs
from kirana.sources.csv import parse_csv_text, read_csv, write_csv
from kirana.sources.outputs import current_output, output_location

CASES = {
    "profile_shape": (jobs.profile_shape, jobs.PROFILE_SHAPE_SQL),
    "profile_columns": (jobs.profile_columns, jobs.PROFILE_COLUMNS_SQL),
    "profile_dtypes": (jobs.profile_dtypes, jobs.PROFILE_DTYPES_SQL),
    "profile_nulls": (jobs.profile_nulls, jobs.PROFILE_NULLS_SQL),
    "fill_missing": (jobs.fill_missing, jobs.FILL_MISSING_SQL),
    "drop_duplicates": (jobs.drop_duplicates, jobs.DROP_DUPLICATES_SQL),
    "parse_currency": (jobs.parse_currency, jobs.PARSE_CURRENCY_SQL),
    "derive_amount": (jobs.derive_amount, jobs.DERIVE_AMOUNT_SQL),
    "filter_threshold": (jobs.filter_threshold, jobs.FILTER_THRESHOLD_SQL),
    "clean_listings": (jobs.clean_listings, jobs.CLEAN_LISTINGS_SQL),
    "csv_sink": (jobs.csv_sink, jobs.CSV_SINK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf, duck):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf)), plain_rows(duck.execute(sql).fetchall()))


def test_approx_distinct_within_five_percent(spark, sf, duck):
    got = {r["column_name"]: r["approx_distinct"] for r in jobs.profile_approx_distinct(spark, sf).collect()}
    want = dict(duck.execute(jobs.EXACT_DISTINCT_SQL).fetchall())
    assert got.keys() == want.keys()
    for column, exact in want.items():
        assert abs(got[column] - exact) <= 0.05 * exact, column


# --------------------------------------------------------------------------
# Landed CSV files, checked against Python's own CSV reader


def _typed(text, kind):
    if text is None or text in MISSING_TOKENS:
        return None
    if kind == "double":
        return float(text)
    if kind == "bigint":
        return int(float(text))
    return text


def _parse_by_hand(files):
    kinds = {f.name: f.dataType.simpleString() for f in clean.LISTING_SCHEMA}
    out = []
    for name, content in files.items():
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = records[0]
        for no, rec in enumerate(records[1:], start=1):
            row = dict(zip(header, rec))
            out.append((name, no, *[_typed(row.get(c), kinds[c]) for c in kinds]))
    return out


def _landed(duck):
    return dict(duck.execute("SELECT file_name, any_value(content) FROM listing_files GROUP BY 1").fetchall())


def test_csv_scan_matches_python_reader(spark, sf, duck):
    got = spark_rows(jobs.csv_scan(spark, sf))
    assert_same_rows(got, plain_rows(_parse_by_hand(_landed(duck))))


def _price_by_hand(text):
    if text is None:
        return None
    t = text.replace("₹", "").replace(",", "").replace('"', "").strip()
    return float(t) if t else None


def _clean_by_hand(rows):
    fills = clean.FILL_VALUES
    names = [f.name for f in clean.LISTING_SCHEMA]
    seen, out = set(), []
    for row in rows:
        rec = dict(zip(names, row))
        for col, value in fills.items():
            v = rec[col]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                rec[col] = value
        if isinstance(rec["rating"], float) and math.isnan(rec["rating"]):
            rec["rating"] = None
        key = tuple(rec[c] for c in names)
        if key in seen:
            continue
        seen.add(key)
        price = _price_by_hand(rec["final_price"])
        count = rec["ratings_count"]
        total = price * count if price is not None and count is not None else None
        out.append(tuple(price if c == "final_price" else rec[c] for c in names) + (total,))
    return out


def test_clean_listing_files_matches_hand_cleaning(spark, sf, duck):
    parsed = [r[2:] for r in _parse_by_hand(_landed(duck))]
    got = spark_rows(jobs.clean_listing_files(spark, sf))
    assert_same_rows(got, plain_rows(_clean_by_hand(parsed)))


def test_clean_listings_writes_the_cleaned_csv(spark, sf):
    cleaned = jobs.clean_listings(spark, sf)
    assert cleaned.columns[-1] == "total_amount"
    out = current_output(spark, output_location(spark, "clean_listings")).removeprefix("file:")
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    with open(sorted(glob.glob(os.path.join(out, "part-*.csv")))[0], encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n").split(",")[0] == '"title"'
    back = read_csv(spark, out, cleaned.schema, missing=("",))
    assert back.count() == cleaned.count()


# --------------------------------------------------------------------------
# Edge cases on small rows built here


def _prices(spark, texts, strict=True):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_currency(F.col("t"), strict)).collect()]


def test_price_text_forms(spark):
    texts = ["₹1,299", " ₹ 640 ", '"₹2,573.00"', "₹12,34,567.50", "\t1,045.00", "799\t ", None, ""]
    assert _prices(spark, texts) == [1299.0, 640.0, 2573.0, 1234567.5, 1045.0, 799.0, None, None]


def test_price_junk_fails_or_nulls(spark):
    with pytest.raises(PySparkException):
        _prices(spark, ["free"])
    with pytest.raises(PySparkException):
        _prices(spark, ["12d"])
    assert _prices(spark, ["free", "12d", "0x1p3"], strict=False) == [None, None, None]


def _listing_rows(spark, rows):
    return spark.createDataFrame(rows, clean.LISTING_SCHEMA)


def _row(title="t", rating=4.5, count=2, price="₹1,000", discount=None, **text):
    cols = ["what_customers_said", "seller_name", "videos", "seller_information", "variations", "initial_price"]
    return (title, rating, count, price, discount, *[text.get(c) for c in cols])


def test_threshold_drops_null_and_nan(spark):
    df = _listing_rows(spark, [_row(rating=None), _row(rating=float("nan")), _row(rating=4.0), _row(rating=4.1)])
    assert [r.rating for r in clean.filter_threshold(df).collect()] == [4.1]


def test_fill_is_idempotent_and_keeps_present_values(spark):
    df = _listing_rows(spark, [_row(discount=float("nan"), seller_name=""), _row(rating=float("nan"))])
    once = clean.fill_missing(df)
    assert spark_rows(clean.fill_missing(once)) == spark_rows(once)
    first, second = once.collect()
    assert first.discount == 0.0 and first.seller_name == "" and first.videos == "No video"
    assert math.isnan(second.rating)


def test_cleaning_merges_null_and_zero_discount_but_not_price_notation(spark):
    df = _listing_rows(
        spark,
        [_row(discount=None), _row(discount=0.0), _row(price="1000", discount=0.0), _row(price=None, count=None)],
    )
    rows = clean.clean_listings(df).collect()
    assert len(rows) == 3
    amounts = sorted((r.final_price, r.total_amount) for r in rows if r.final_price is not None)
    assert amounts == [(1000.0, 2000.0), (1000.0, 2000.0)]
    assert [r.total_amount for r in rows if r.final_price is None] == [None]


def test_deduplication_is_idempotent(spark, sf):
    once = jobs.drop_duplicates(spark, sf)
    assert once.count() == clean.drop_duplicates(once).count()


# Made-up listing texts for the test, with the awkward characters a CSV
# writer must survive.
_AWKWARD = [
    ("  padded title  ", 4.2, 3, '"₹2,573.00"', 5.0, 'says "great",\nthen\r\nmore', "₹ seller", None, "a,b", "", "x"),
    ("plain", float("nan"), None, None, None, None, None, None, None, None, None),
]


def test_csv_round_trip_keeps_values(spark):
    df = _listing_rows(spark, _AWKWARD)
    path = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="kirana-csv-"), "out"))
    back = read_csv(spark, path, clean.LISTING_SCHEMA, missing=("",)).collect()
    first = [r for r in back if r.title == "  padded title  "][0]
    assert tuple(first)[:9] == _AWKWARD[0][:9] and first.variations is None and first.initial_price == "x"
    again = write_csv(read_csv(spark, path, clean.LISTING_SCHEMA, missing=("",)), path + "-again")
    assert sorted(map(repr, read_csv(spark, again, clean.LISTING_SCHEMA, missing=("",)).collect())) == sorted(
        map(repr, back)
    )


@pytest.mark.parametrize("broken", ['"never closed,1\nx,2\n', '"x"y,1\n'])
def test_text_outside_every_record_fails_with_the_file_name(spark, broken):
    # Corrupted on purpose for the test.
    rows = [("good.csv", "title,rating\na,1\n"), ("bad.csv", "title,rating\n" + broken)]
    files = spark.createDataFrame(rows, "file_name string, content string")
    with pytest.raises(Exception, match="bad.csv"):
        parse_csv_text(files, clean.LISTING_SCHEMA).collect()


def test_file_text_is_never_shuffled(spark, sf):
    plan = jobs.csv_scan(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "content" in line]
    assert "content" in plan


def test_parse_csv_text_by_header_name(spark):
    # Made-up file: columns in another order, CRLF line ends, a token and a blank line.
    content = 'rating,title,ratings_count\r\n4.0,"a ""b"", c",12.0\r\n\r\nNA,"multi\nline",7\r\n'
    files = spark.createDataFrame([("f.csv", content)], "file_name string, content string")
    schema = T.StructType(
        [
            T.StructField("title", T.StringType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("ratings_count", T.LongType()),
            T.StructField("discount", T.DoubleType()),
        ]
    )
    rows = [tuple(r) for r in parse_csv_text(files, schema).orderBy("record_no").collect()]
    assert rows == [("f.csv", 1, 'a "b", c', 4.0, 12, None), ("f.csv", 2, "multi\nline", None, 7, None)]


def test_landed_files_with_nulls_and_repeats(spark, odd, odd_duck):
    assert_same_rows(spark_rows(jobs.csv_scan(spark, odd)), plain_rows(_parse_by_hand(_landed(odd_duck))))
    parsed = [r[2:] for r in _parse_by_hand(_landed(odd_duck))]
    assert_same_rows(spark_rows(jobs.clean_listing_files(spark, odd)), plain_rows(_clean_by_hand(parsed)))


def test_read_csv_infers_types_around_missing_tokens(spark, tmp_path):
    path = tmp_path / "landed"
    path.mkdir()
    # Made-up file for the test: a count with a token and a trailing .0, a price column, text.
    (path / "part-0.csv").write_text('count,price,name\n3,1.5,a\nNA,2,"b, c"\n7.0,nan,\n', encoding="utf-8")
    df = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(3, 1.5, "a"), (None, 2.0, "b, c"), (7, None, None)], key=repr)


def test_estimates_count_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("",), (None,)], "t string")
    assert df.agg(approx_count_distinct(F.col("t"), T.StringType())).first()[0] == pytest.approx(3)


def test_streamed_rows_are_told_apart_by_a_digest(spark):
    rows = [("a", None, 0.0), ("a", "", 0.0), ("a", "", -0.0), (None, "a", 0.0), ("a", None, None), ("a", None, 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert clean.drop_streamed_duplicates(df).count() == clean.drop_duplicates(df).count() == 4


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_seller_summary_matches_sql(spark, tables, request):
    folder, con = request.getfixturevalue(tables), request.getfixturevalue("duck" if tables == "sf" else "odd_duck")
    assert_same_rows(spark_rows(jobs.seller_summary(spark, folder)), plain_rows(con.execute(jobs.SELLER_SUMMARY_SQL).fetchall()))

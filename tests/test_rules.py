"""Column rules and DataFrame steps on small rows built here, odd rows
included."""

from __future__ import annotations

import datetime as dt
import io

from pyspark.sql import functions as F

from drivestat.functions.brand import brand_of
from drivestat.functions.dates import file_date_of
from drivestat.functions.text import empty_to_null, parse_int32
from drivestat.operators import cleaning, periods, reports, validation
from drivestat.plans.storage import widen_to_months, with_surrogate_id
from drivestat.schemas import LINES_SCHEMA

D = dt.date


def test_parse_int32_accepts_padded_integers_only(spark):
    texts = [" 0", "0 ", "+0", "00", "1", "-1", "2", "x", "1.0", "true", "1_0", "", None,
             "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_int32("t").alias("v")).collect())
    assert got == {
        " 0": 0, "0 ": 0, "+0": 0, "00": 0, "1": 1, "-1": -1, "2": 2, "x": None,
        "1.0": None, "true": None, "1_0": None, "": None, None: None, "99999999999": None,
    }


def test_empty_to_null_changes_only_the_empty_string(spark):
    df = spark.createDataFrame([("",), (" ",), ("NULL",), (None,), ("a",)], "t string")
    got = [r[0] for r in df.select(empty_to_null("t")).collect()]
    assert got == [None, " ", "NULL", None, "a"]


def test_file_date_comes_from_the_base_name(spark):
    paths = {
        "a/2021-08-19.csv": D(2021, 8, 19),
        "a/extra/2019-1-2.csv": D(2019, 1, 2),
        "a/2021-03-05.v2.csv": D(2021, 3, 5),
        "a/notes.csv": None,
        "a/2021-02-30.csv": None,
    }
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = dict(df.select("p", file_date_of("p").alias("d")).collect())
    assert got == paths


def test_brand_prefixes_are_case_sensitive_and_untrimmed(spark):
    models = {
        "ST4000DM000": "Seagate", "Seagate X": "Seagate", "st4000": "Others",
        " ST4000": "Others", "TOSHIBA MG07": "Toshiba", "Toshiba X": "Others",
        "WDC WUH7": "Western Digital", "WD Blue": "Others", "HGST H": "HGST",
        "Hitachi H2": "Others", "CT250": "Crucial", "DELLBOSS VD": "Dell BOSS",
        "NULL": "Others",
    }
    df = spark.createDataFrame([(m,) for m in models], "m string")
    got = dict(df.select("m", brand_of("m").alias("b")).collect())
    assert got == models


def test_month_intervals_step_from_the_previous_end(spark):
    extent = spark.createDataFrame([(D(2019, 1, 31), D(2019, 4, 27))], "min_date date, max_date date")
    got = [tuple(r) for r in periods.month_intervals(extent).orderBy("start_date").collect()]
    assert got == [
        (D(2019, 1, 31), D(2019, 2, 28)),
        (D(2019, 2, 28), D(2019, 3, 28)),
        (D(2019, 3, 28), D(2019, 4, 28)),
    ]


def test_month_intervals_of_an_empty_extent_is_empty(spark):
    extent = spark.createDataFrame([(None, None)], "min_date date, max_date date")
    assert periods.month_intervals(extent).count() == 0


def test_widen_to_months():
    assert widen_to_months(D(2019, 1, 31), D(2019, 2, 28)) == (D(2019, 1, 1), D(2019, 3, 1))
    assert widen_to_months(D(2019, 12, 5), D(2020, 1, 1)) == (D(2019, 12, 1), D(2020, 1, 1))


def test_cleaning_dedups_before_dropping_the_serial(spark):
    rows = [
        (D(2021, 1, 1), "S1", "M", 0),
        (D(2021, 1, 1), "S1", "M", 0),  # exact repeat: one kept
        (D(2021, 1, 1), "S2", "M", 0),  # another drive, same model: kept
        (D(2021, 1, 1), "S1", "M", 1),  # same drive flagged both ways: both kept
        (D(2021, 1, 1), "S3", "M", 2),  # out-of-range flag: dropped
        (D(2021, 1, 1), None, "M", 0),  # incomplete: dropped
        (D(2021, 1, 1), "S4", None, 0),  # incomplete: dropped
    ]
    raw = spark.createDataFrame(rows, "date date, serial_number string, model string, failure int")
    got = sorted(tuple(r) for r in cleaning.clean(raw).collect())
    assert got == [(D(2021, 1, 1), "M", 0), (D(2021, 1, 1), "M", 0), (D(2021, 1, 1), "M", 1)]
    bucketed = sorted(tuple(r) for r in cleaning.clean_by_month_buckets(raw, 1).collect())
    assert bucketed == got
    daily = reports.daily_summary(cleaning.clean(raw)).collect()
    assert [tuple(r) for r in daily] == [(D(2021, 1, 1), 3, 1)]


def test_file_reason_precedence(spark):
    # Lines of three files: a file takes the first reason, in a fixed order,
    # that any of its lines has.
    lines = [
        ("a.zip", "f1", "2021-01-01", "S", "M", "0", 5, True),
        ("a.zip", "f1", "2021-01-01", "S", None, None, 2, False),
        ("a.zip", "f1", "2021-01-01", "S", "M", "x", 5, True),
        ("a.zip", "f2", "2021-01-01", "S", "M" * 300, "0", 5, True),
        # An empty flag: NULL text on a line that has the field.
        ("a.zip", "f3", "2021-01-01", "S", "M", None, 5, True),
    ]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    got = {r["file_path"]: r["reason"] for r in validation.file_problems(df).collect()}
    assert got == {"f1": "bad_failure", "f2": "too_long", "f3": None}


def test_surrogate_ids_are_unique_and_keep_every_row(spark):
    rows = [(i % 7, f"s{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    with_id = with_surrogate_id(df)
    assert with_id.columns == ["id", "a", "b"]
    assert with_id.select("id").distinct().count() == 500
    assert sorted(tuple(r) for r in with_id.drop("id").collect()) == sorted(rows)
    assert with_id.filter(F.col("id").isNull()).count() == 0


def test_cleaning_a_few_months_per_job_gives_the_same_table(spark, sf0001):
    from drivestat.plans import catalog, pipeline, storage
    from drivestat.session import work_dir

    whole = pipeline.TablePaths.under(work_dir(spark, "whole"))
    pipeline.build_tables(spark, catalog.members(spark, sf0001), catalog.lines(spark, sf0001), whole)
    stepped = pipeline.TablePaths.under(work_dir(spark, "stepped"))
    pipeline.ingest_tables(spark, catalog.members(spark, sf0001), catalog.lines(spark, sf0001), stepped)
    pipeline.clean_tables(spark, stepped, months_per_job=5)

    def rows(p):
        return sorted(tuple(r) for r in storage.read_cleaned(spark, p.cleaned).collect())

    assert rows(stepped) == rows(whole)
    assert len(rows(whole)) > 0

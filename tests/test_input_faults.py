"""Faulty input files and months that lose all their rows; all rows are made up."""

from __future__ import annotations

import datetime as dt
import io

import pytest

from drivestat.functions.text import failure_is_bad
from drivestat.plans import ingest, pipeline, storage
from drivestat.schemas import RAW_SCHEMA


def test_a_line_break_after_digits_is_bad(spark):
    rows = spark.createDataFrame([("0\n",), ("0 ",), ("",)], "f string").select(failure_is_bad("f")).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_every_misnamed_file_is_named():
    assert "b.csv" in str(ingest.BadFileNameError(["a.csv", "b.csv"]))


def test_a_month_that_cleans_to_nothing_ends_empty(spark, tmp_path):
    paths = pipeline.TablePaths.under(str(tmp_path))

    def raw(january_flag):
        fields = {"serial_number": "s", "model": "m", "archive": "a", "file_path": "f"}
        rows = [
            {**fields, "date": dt.date(2020, month, 5), "failure": flag}
            for month, flag in ((1, january_flag), (2, 0))
        ]
        return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)

    def stored():
        return [r.date.month for r in storage.read_cleaned(spark, paths.cleaned).orderBy("date").collect()]

    storage.replace_raw(raw(0), paths.raw)
    pipeline.clean_tables(spark, paths)
    assert stored() == [1, 2]
    storage.replace_raw(raw(3), paths.raw)
    pipeline.clean_range(spark, paths, dt.date(2020, 1, 1), dt.date(2020, 2, 1))
    assert stored() == [2]
    pipeline.resume_cleaning(spark, paths)
    assert stored() == [2]

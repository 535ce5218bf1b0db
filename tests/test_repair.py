"""Stored tables mended from their archives, and reports from a database; all rows are
made up."""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from drivestat.plans import file_jobs, pipeline, repair, storage
from drivestat.schemas import RAW_SCHEMA

HEADER = "date,serial_number,model,capacity_bytes,failure\n"
D = dt.date


@pytest.fixture()
def source(tmp_path) -> str:
    folder = tmp_path / "source"
    folder.mkdir()
    with zipfile.ZipFile(folder / "one.zip", "w") as zf:
        for month in range(1, 7):
            zf.writestr(f"2020-{month:02d}-05.csv", HEADER + f"x,s1,,1,0\nx,s2,ST{month},1,0\nx,s2,ST{month},1,0\n")
    return str(folder)


def _tables(spark, paths):
    def rows(table):
        return sorted(map(repr, table.collect()))

    return rows(storage.read_raw(spark, paths.raw)), rows(storage.read_cleaned(spark, paths.cleaned))


def _damage(spark, paths):
    """February lacks a file, March holds it twice, April has a serial in the place of
    the model, and July belongs to an archive that is gone."""
    raw = storage.read_raw(spark, paths.raw)
    month = F.month("date")
    swapped = raw.filter(month == 4).withColumns({"serial_number": F.col("model"), "model": F.col("serial_number")})
    late = spark.createDataFrame([("gone.zip", "2020-07-05.csv", D(2020, 7, 5), "s9", "ST9", 0)], RAW_SCHEMA)
    rows = raw.filter(~month.isin(2, 4)).union(raw.filter(month == 3)).union(swapped).union(late)
    storage.write_raw_months(rows.filter(month > 2).checkpoint(), paths.raw)
    storage.empty_months(spark, paths.raw, RAW_SCHEMA, {D(2020, 2, 1)})
    pipeline.clean_tables(spark, paths)


MENDED = [
    ("gone.zip", "2020-07-05.csv", 0, 1), ("one.zip", "2020-02-05.csv", 3, 0),
    ("one.zip", "2020-03-05.csv", 3, 6), ("one.zip", "2020-04-05.csv", 3, 3),
]


def _january(spark, path):
    return {r[0] for r in spark.read.parquet(f"{path}/month=2020-01-01").select(F.input_file_name()).collect()}


def test_only_damaged_files_are_mended(spark, tmp_path, source):
    paths = pipeline.TablePaths.under(str(tmp_path / "tables"))
    file_jobs.analyze_archives(spark, source, paths)
    whole = _tables(spark, paths)
    _damage(spark, paths)
    assert _tables(spark, paths) != whole
    before = _january(spark, paths.raw), _january(spark, paths.cleaned)
    assert sorted(map(tuple, repair.repair_tables(spark, source, paths).collect())) == MENDED
    assert _tables(spark, paths) == whole
    assert (_january(spark, paths.raw), _january(spark, paths.cleaned)) == before
    assert repair.repair_tables(spark, source, paths).isEmpty()


@pytest.mark.parametrize("stopped_at", ["write_cleaned_months", "write_raw_months"])
def test_a_stopped_repair_is_finished_by_the_next(spark, tmp_path, source, monkeypatch, stopped_at):
    paths = pipeline.TablePaths.under(str(tmp_path / "tables"))
    file_jobs.analyze_archives(spark, source, paths)
    whole = _tables(spark, paths)
    _damage(spark, paths)

    def stop(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, stopped_at, stop)
        repair.repair_tables(spark, source, paths)
    repair.repair_tables(spark, source, paths)
    assert _tables(spark, paths) == whole


def _raw(spark, *rows):
    """Raw rows of one archive, given as file, date and serial number."""
    found = [("a.zip", path, date, serial, "ST1", 0) for path, date, serial in rows]
    return storage.with_month(spark.createDataFrame(found, RAW_SCHEMA))


def test_files_are_compared_without_sorting_their_rows(spark):
    rows = _raw(spark, ("f", D(2020, 1, 5), "s1"))
    plan = repair.damaged_files(rows, rows)._jdf.queryExecution().sparkPlan().toString()
    # Only a HashAggregate adds up any number of files without a sort.
    readers = re.findall(r"(\w*Aggregate)(?:(?!Aggregate).)*Scan", plan, re.DOTALL)
    assert readers == ["HashAggregate", "HashAggregate"]


def test_repeats_null_dates_and_further_months_of_a_file_count(spark):
    same = [("same", None, "s1"), ("same", None, "s1"), ("same", D(2020, 1, 5), None), ("same", D(2020, 2, 5), "s2")]
    expected = _raw(spark, *same, ("less", D(2020, 1, 5), "s1"), ("less", D(2020, 1, 5), "s1"), ("gone", None, "s1"))
    stored = _raw(spark, *same, ("less", D(2020, 1, 5), "s1"), ("more", D(2020, 3, 5), "s1"), ("more", D(2020, 4, 5), "s1"))
    found = repair.damaged_files(expected, stored).collect()
    assert sorted((r.file_path, r.expected_rows, r.stored_rows, sorted(m.month for m in r.months)) for r in found) == [
        ("gone", 1, 0, []), ("less", 2, 1, [1]), ("more", 0, 2, [3, 4]),
    ]


def test_missing_tables_are_filled(spark, tmp_path, source):
    paths = pipeline.TablePaths.under(str(tmp_path / "tables"))
    assert repair.repair_tables(spark, source, paths).count() == 6
    whole = pipeline.TablePaths.under(str(tmp_path / "whole"))
    file_jobs.analyze_archives(spark, source, whole)
    assert _tables(spark, paths) == _tables(spark, whole)

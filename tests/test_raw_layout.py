"""How the raw table is laid out in files; all rows are made up."""

from __future__ import annotations

import datetime as dt

from drivestat.plans import storage
from drivestat.schemas import RAW_SCHEMA


def test_a_month_is_written_by_few_tasks(spark, tmp_path):
    rows = [("a.zip", "f.csv", dt.date(2020, month, 1), f"s{n}", "M", 0) for n in range(50) for month in (1, 2)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(8)
    storage.replace_raw(raw, str(tmp_path / "raw"))
    assert storage.read_raw(spark, str(tmp_path / "raw")).count() == 100
    assert len(list((tmp_path / "raw").glob("month=*/*.parquet"))) == 2

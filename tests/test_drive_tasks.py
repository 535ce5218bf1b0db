"""Lines dealt by drive give each task a bounded number; all lines are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drivestat.operators import forecast, smart


@pytest.fixture()
def lines(spark, monkeypatch):
    monkeypatch.setattr(smart, "TASK_LINES", 10, raising=False)
    return spark.range(500).select(
        F.lit("a.zip").alias("archive"), F.lit("2020-01-05.csv").alias("file_path"),
        F.lit("2020-01-05").cast("date").alias("date"), F.col("id").cast("string").alias("serial_number"),
        F.lit("M").alias("model"), F.array(F.lit("7")).alias("smart_fields"),
        F.lit("date,serial_number,model,capacity_bytes,failure,smart_5_raw").alias("header"),
    )


def test_more_lines_are_split_into_readings_by_more_tasks(spark, lines):
    headers = lines.select("archive", "file_path", "header").distinct()
    attributes = smart.numbered_attributes(headers)
    history = smart.value_history(lines, smart.file_fields(headers, attributes), attributes)
    assert "hashpartitioning(serial_number" in (plan := history._jdf.queryExecution().toString()) and ", 50)" in plan
    assert history.count() == 500


def test_more_lines_are_sorted_for_monthly_facts_by_more_tasks(lines):
    facts = forecast.monthly_facts(lines)
    assert "hashpartitioning(serial_number" in (plan := facts._jdf.queryExecution().toString()) and ", 50)" in plan
    assert facts.count() == 500

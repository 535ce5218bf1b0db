"""Survival, report gaps, SMART signs and forecasts on hand-worked, made-up drives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from drivestat.operators import forecast, lifetimes, smart, validation
from drivestat.plans import catalog, catalog_sql
from tests.helpers import bag, duckdb_rows

D = dt.date


def test_survival_counts_drives_still_in_service(spark):
    """Four drives of one brand: one fails after 2 days, one leaves after 3, one fails
    after 4, one on the day it is first listed."""
    lives = [("a", 0, None), ("a", 2, 1), ("b", 0, None), ("b", 3, None), ("c", 0, None), ("c", 4, 1), ("d", 0, 1)]
    rows = [(D(2020, 1, 1 + day), drive, "ST1", flag or 0) for drive, day, flag in lives]
    rows += [(D(2020, 1, 3), "a", "ST1", 0), (D(2020, 1, 2), "a", "other", 0), (D(2020, 1, 9), "a", "ST1", 1)]
    deduped = spark.createDataFrame(rows, "date date, serial_number string, model string, failure int")
    got = lifetimes.brand_survival(lifetimes.drive_lives(deduped)).orderBy("days").collect()
    assert [(r.brand, r.days, r.at_risk, r.failures) for r in got] == [
        ("Seagate", 0, 4, 1), ("Seagate", 2, 3, 1), ("Seagate", 4, 1, 1),
    ]
    assert [round(r.survival, 9) for r in got] == [0.75, 0.5, 0.0]
    assert lifetimes.brand_survival(lifetimes.drive_lives(deduped.limit(0))).count() == 0


def test_gaps_are_whole_runs_with_their_rejected_files(spark):
    covered = spark.createDataFrame(
        [("s", D(2020, 1, day)) for day in (1, 1, 2, 5, 9)] + [(None, D(2020, 1, 1)), (None, D(2020, 1, 3))],
        "site string, date date",
    )
    rejected = spark.createDataFrame(
        [("s", D(2020, 1, day)) for day in (1, 3, 4, 4, 20)] + [("unknown", D(2020, 1, 3))], "site string, date date"
    )
    got = lifetimes.report_gaps(covered, rejected).orderBy("site", "gap_start").collect()
    assert [tuple(r) for r in got] == [
        (None, D(2020, 1, 2), D(2020, 1, 2), 1, 0),
        ("s", D(2020, 1, 3), D(2020, 1, 4), 2, 3),
        ("s", D(2020, 1, 6), D(2020, 1, 8), 3, 0),
    ]


LINES = "archive string, file_path string, date date, serial_number string, model string, failure int, smart_fields array<string>"


def test_fields_are_named_by_their_own_header(spark):
    """Two files name the same places otherwise; 70 names need two masks."""
    many = ",".join(f"n{i:02d}" for i in range(70))
    headers = spark.createDataFrame(
        [("z", "f", "a,b,c,d,e,x,,y"), ("z", "g", f"a,b,c,d,e,y,{many}"), ("z", "none", None), ("z", "short", "a,b")],
        "archive string, file_path string, header string",
    )
    lines = [
        ("z", "f", D(2020, 1, 1), "s", "M", 0, ["0", "7", "3"]),
        ("z", "f", D(2020, 3, 1), "s", "M", 1, ["5", "7", "-1"]),
        ("z", "g", D(2020, 3, 1), "s", "M", 1, ["4", *["1"] * 70]),
        ("z", "g", D(2020, 3, 1), "s", "M", 1, ["0", *["1"] * 70]),
        ("z", "g", D(2020, 3, 2), "s", "M", 1, ["9"]),
        ("z", "g", D(2020, 3, 2), "t", "M", 0, ["99999999999999999999", None]),
        ("z", "none", D(2020, 3, 2), "t", "M", 0, ["1"]),
        ("z", "f", D(2020, 3, 2), "t", "M", 0, None),
    ]
    attributes = smart.numbered_attributes(headers)
    signs = smart.failure_signs(spark.createDataFrame(lines, LINES), smart.file_fields(headers, attributes), attributes)
    got = {r.attribute: tuple(r)[1:] for r in signs.collect()}
    assert got.pop("x") == (1, 1, 1, 0, None) and got.pop("y") == (1, 1, 1, 1, 1.0)
    assert len(got) == 70 and set(got.values()) == {(1, 1, 0, 0, None)}


def _risks(lines, headers):
    facts = forecast.monthly_facts(lines.join(headers, ["archive", "file_path"]))
    months = forecast.with_outcomes(facts, lifetimes.first_failures(lines))
    odds = forecast.learned_odds(months, D(2022, 1, 1))
    rated = forecast.failure_forecast(months, odds, D(2022, 1, 1), D(2022, 3, 1))
    return {(r.month, r.serial_number): r for r in rated.collect()}


def test_risks_follow_what_failed_before_and_never_later_lines(spark):
    """In earlier years, drives with readings near 1,000 fail within weeks."""
    rows = []
    for n in range(40):
        worn = n % 4 == 0
        rows += [("z", "f", D(2021, 1 + n % 6, 1), f"old{n}", "M", 0, ["1000" if worn else "1"])]
        rows += [("z", "f", D(2021, 1 + n % 6, 20), f"old{n}", "M", int(worn), ["1"])]
    rows += [("z", "f", D(2022, 1, 5), "worn", "M", 0, ["900"]), ("z", "f", D(2022, 1, 5), "fresh", "M", 0, ["1"])]
    later = [("z", "f", D(2022, 1, 9), "fresh", "M", 1, ["5000"]), ("z", "f", D(2022, 2, 1), "fresh", "M", 0, ["1"])]
    headers = spark.createDataFrame([("z", "f", "a,b,c,d,e,wear")], "archive string, file_path string, header string")
    before = _risks(spark.createDataFrame(rows, LINES), headers)
    after = _risks(spark.createDataFrame(rows + later, LINES), headers)
    january = D(2022, 1, 1)
    assert before[january, "worn"].risk > before[january, "fresh"].risk
    assert {key: r.risk for key, r in before.items()} == {key: r.risk for key, r in after.items()}
    assert [after[january, s].fails_soon for s in ("worn", "fresh")] == [False, True]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_rows_and_ranking(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rated = catalog.failure_forecast(spark, folder).toPandas()
    _, rows = duckdb_rows(folder, catalog_sql.FAILURE_FORECAST_ROWS)
    keys = rated[["month", "serial_number", "as_of", "fails_soon"]]
    assert bag(keys.itertuples(index=False)) == bag(rows)
    assert rated["risk"].between(0, 1).all()
    fails, others = rated[rated["fails_soon"]], rated[~rated["fails_soon"]]
    if len(fails) >= 50:
        places = rated["risk"].rank()[fails.index].sum() - len(fails) * (len(fails) + 1) / 2
        assert places / (len(fails) * len(others)) >= 0.55


def test_lines_are_not_shuffled_to_drop_bad_files(spark, data_root):
    """The dropped files are a small stored table, however large the file status is."""
    folder = os.path.join(data_root, "sf0.001")
    parts = catalog.ingested(spark, folder)
    size = parts.dropped._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(size) < 10_000
    plan = parts.raw._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert validation.dropped_files(parts.status).count() == parts.dropped.count()

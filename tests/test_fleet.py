"""Fleet turnover, value history, spare drives and archive copies on hand-worked,
made-up drives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from drivestat.operators import archive_copies, fleet, smart
from drivestat.plans import catalog, catalog_sql
from tests.helpers import bag, duckdb_rows

D = dt.date


def test_turnover_balances_every_month(spark):
    """a fails in March and is listed once more; b is withdrawn in January; c stays, unseen
    for two months; d comes and fails on the last date."""
    seen = [
        ("s", D(2020, 1, 5), "a", 0), ("s", D(2020, 3, 10), "a", 1), ("s", D(2020, 4, 2), "a", 0),
        ("s", D(2020, 1, 5), "b", 0), ("s", D(2020, 1, 20), "b", 0),
        ("s", D(2020, 1, 5), "c", 0), ("s", D(2020, 4, 2), "c", 0), ("s", D(2020, 4, 2), "d", 1),
        (None, D(2020, 1, 31), "a", 0),
    ]
    rows = spark.createDataFrame(seen + seen[:3], "site string, date date, serial_number string, failure int")
    got = fleet.fleet_turnover(rows).orderBy("site", "month").collect()
    assert [tuple(r) for r in got] == [
        (None, D(2020, 1, 1), 0, 1, 0, 0, 1),
        ("s", D(2020, 1, 1), 0, 3, 0, 1, 2),
        ("s", D(2020, 2, 1), 2, 0, 0, 0, 2),
        ("s", D(2020, 3, 1), 2, 0, 1, 0, 1),
        ("s", D(2020, 4, 1), 1, 1, 1, 0, 1),
    ]
    assert fleet.fleet_turnover(rows.limit(0)).count() == 0


def test_history_joins_runs_over_months_and_missing_days(spark):
    headers = spark.createDataFrame([("z", "f", "a,b,c,d,e,x,,y")], "archive string, file_path string, header string")
    values = [
        (D(2020, 1, 30), "5"), (D(2020, 1, 31), "5"), (D(2020, 1, 31), "4"), (D(2020, 2, 2), "5"),
        (D(2020, 2, 3), "7"), (D(2020, 2, 5), "-1"), (D(2020, 2, 7), "7"), (D(2020, 3, 1), "5"),
    ]
    lines = spark.createDataFrame(
        [("z", "f", day, "s", [value, "9"]) for day, value in values],
        "archive string, file_path string, date date, serial_number string, smart_fields array<string>",
    )
    attributes = smart.numbered_attributes(headers)
    history = smart.value_history(lines, smart.file_fields(headers, attributes), attributes)
    assert [tuple(r) for r in history.orderBy("first_date").collect()] == [
        ("s", "x", D(2020, 1, 30), D(2020, 2, 2), 5, 3),
        ("s", "x", D(2020, 2, 3), D(2020, 2, 7), 7, 2),
        ("s", "x", D(2020, 3, 1), D(2020, 3, 1), 5, 1),
    ]


def test_copies_are_held_against_all_their_originals(spark):
    names = [
        ("a.zip", "a/1.csv"), ("a.zip", "b/1.csv"), ("a_fix.zip", "a_fix/1.csv"), ("backup/a_fix.zip", "1.csv"),
        ("backup/a.zip", "a/2.csv"), ("a_fix.zip.zip", "a/1.csv"),
    ]
    lines = [
        ("a.zip", "a/1.csv", "s1", "M", "0"), ("a.zip", "b/1.csv", "s2", None, "0"), ("a.zip", "b/1.csv", "s2", None, "0"),
        ("a_fix.zip", "a_fix/1.csv", "s1", "M", "0"), ("a_fix.zip", "a_fix/1.csv", "s2", "", "0"),
        ("backup/a.zip", "a/2.csv", "s9", "M", "0"),
    ]
    compared = archive_copies.copied_members(spark.createDataFrame(names, "archive string, file_path string"))
    table = spark.createDataFrame(lines, "archive string, file_path string, serial_number string, model string, failure string")
    got = archive_copies.copy_differences(table, compared)
    assert bag(got.collect()) == bag([
        ("a_fix.zip", "a_fix/1.csv", "s2", "", "0", "copy"),
        ("a_fix.zip", "a_fix/1.csv", "s2", None, "0", "original"),
        ("backup/a_fix.zip", "1.csv", "s1", "M", "0", "original"),
        ("backup/a_fix.zip", "1.csv", "s2", None, "0", "original"),
    ])


def _forecasts(spark, rows) -> dict:
    valid = spark.createDataFrame(rows, "date date, serial_number string, model string, failure int")
    at_risk = fleet.quarters_at_risk(valid, D(2021, 10, 1))
    return {(r.quarter, r.model): r for r in fleet.spare_drive_forecast(at_risk, D(2021, 4, 1), prior_drives=10).collect()}


def test_spares_follow_earlier_failures_only(spark):
    """Half the drives of model B fail in the second quarter, none of model A's."""
    first = [(D(2021, 2, 1), f"{model}{i}", model, 0) for model in "AB" for i in range(20)]
    second = [(D(2021, 5, 1), f"{model}{i}", model, int(model == "B" and i < 10)) for model in "AB" for i in range(20)]
    third = [(D(2021, 8, 1), "A1", "A", 1), (D(2021, 8, 2), "B1", "B", 1), (D(2021, 8, 2), "new", "B", 1)]
    before, after = _forecasts(spark, first + second), _forecasts(spark, first + second + third + first)
    counts = {key: (r.drives, r.failures) for key, r in after.items()}
    assert counts == {
        (D(2021, 4, 1), "A"): (20, 0), (D(2021, 4, 1), "B"): (20, 10),
        (D(2021, 7, 1), "A"): (20, 1), (D(2021, 7, 1), "B"): (10, 0),
    }
    assert {key: r.forecast for key, r in before.items()} == {key: r.forecast for key, r in after.items()}
    assert after[D(2021, 7, 1), "B"].forecast > after[D(2021, 7, 1), "A"].forecast > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spare_forecast_beats_the_quarter_before(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = catalog.spare_drive_forecast(spark, folder).collect()
    _, rows = duckdb_rows(folder, catalog_sql.SPARE_DRIVE_ROWS)
    assert bag(r[:4] for r in got) == bag(rows)
    failures = {(r.quarter, r.model): r.failures for r in got}

    def last_quarter(r):
        months = r.quarter.year * 12 + r.quarter.month - 4
        return failures.get((D(months // 12, months % 12 + 1, 1), r.model), 0)

    if sum(failures.values()) >= 50:
        error = sum((r.forecast - r.failures) ** 2 for r in got)
        assert error <= 0.8 * sum((last_quarter(r) - r.failures) ** 2 for r in got)

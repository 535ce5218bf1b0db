"""Every catalog query against its reference SQL, run by DuckDB on the same
tables: the regular tables at one scale and the small copy with odd rows.

Jobs that write and read back whole tables run at the smallest scale, the
others at the middle one."""

from __future__ import annotations

import os

import pytest

from drivestat.plans import catalog, catalog_sql
from tests.helpers import assert_same_bag

STORED = {
    "smart_history",
    "date_range_scan",
    "daily_updates_log",
    "ingest_snapshots",
    "raw_table_append",
    "clean_snapshots",
    "cleaned_table_write",
    "cleaned_table_scan",
    "full_refresh",
    "csv_report_sink",
    "run_drive_analysis",
}
LAZY = sorted(set(catalog_sql.SQL_BY_QUERY) - STORED)


@pytest.mark.parametrize("name", LAZY)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(catalog, name)(spark, folder)
    assert_same_bag(df, folder, catalog_sql.SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(STORED))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_table_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(catalog, name)(spark, folder)
    assert_same_bag(df, folder, catalog_sql.SQL_BY_QUERY[name])

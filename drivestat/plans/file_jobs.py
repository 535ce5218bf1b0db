"""Ingest jobs whose input is files: ZIP archives or an extracted folder tree.

Both readers give the members and lines that the catalog gives, so the same
ingest plan (``pipeline.ingest_tables``) checks names, applies the window,
rejects bad files and writes the raw table partitioned by month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from drivestat.plans import pipeline, storage
from drivestat.schemas import DEFAULT_WINDOW_END, DEFAULT_WINDOW_START, LINES_SCHEMA
from drivestat.session import work_dir
from drivestat.sources import csv_files, zip_archives


def ingest_archives(
    spark: SparkSession,
    source: str,
    paths: pipeline.TablePaths,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    bad_names: str = "fail",
) -> DataFrame:
    """Load the CSV members of the ZIP archives directly under ``source`` into
    the raw table at ``paths.raw``; return the stored table.

    A missing source folder, and with ``bad_names='fail'`` a CSV member whose
    name is no date, stop the job before any table is written.
    """
    members, lines = zip_archives.read_archives(spark, source, work_dir(spark, "archive-lines"))
    pipeline.ingest_tables(spark, members, lines, paths, start, end, bad_names=bad_names)
    return storage.read_raw(spark, paths.raw)


def analyze_archives(
    spark: SparkSession,
    source: str,
    paths: pipeline.TablePaths,
    analysis_types: Iterable[str | None] | None = None,
    run_time: dt.datetime | None = None,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    bad_names: str = "fail",
) -> pipeline.RunResult:
    """The whole run from ZIP archives to the chosen CSV reports."""
    members, lines = zip_archives.read_archives(spark, source, work_dir(spark, "archive-lines"))
    return pipeline.run_drive_analysis(
        spark, members, lines, paths, analysis_types, run_time, start, end, bad_names=bad_names
    )


def ingest_folder(
    spark: SparkSession,
    source: str,
    paths: pipeline.TablePaths,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    bad_names: str = "fail",
) -> DataFrame:
    """Load the CSV files of an extracted tree into the raw table.

    Each first-level folder of ``source`` stands for one archive and fills the
    ``archive`` column of the stored rows. Returns the stored table.
    """
    members, parsed = csv_files.read_folder_tree(spark, source)
    # The ingest reads the lines twice; files are parsed once.
    store = work_dir(spark, "folder-lines")
    parsed.write.parquet(store)
    lines = spark.read.schema(LINES_SCHEMA).parquet(store)
    pipeline.ingest_tables(spark, members, lines, paths, start, end, check_archive=False, bad_names=bad_names)
    return storage.read_raw(spark, paths.raw)


def scan_archive_tree(spark: SparkSession, source: str) -> DataFrame:
    """The positional scan of every CSV member the ingest reads, from members
    stored at ``<archive path>/<member path>`` below ``source``."""
    _, lines = csv_files.read_folder_tree(
        spark, source, csv_files.ARCHIVE_MEMBER_PATTERN, check_archive=True
    )
    return csv_files.scan_columns(lines)


def archive_line_counts(spark: SparkSession, source: str) -> DataFrame:
    """``(archive, file_path, n_lines)`` for every member of the archives
    under ``source`` that the ingest reads, junk and non-CSV members too."""
    return zip_archives.member_line_counts(spark, source)

"""Finds and mends the files that broken or repeated runs left wrong in the stored tables.

No record of earlier runs is needed: each file's rows in the source are compared with
its stored ones by their number and by sums of row hashes, which do not depend on the
order and count repeats. Only these sums are shuffled, one row for each file and task.
Files that differ are loaded again, files that the source no longer holds go, and only
the months that hold such rows are written and cleaned again.

The raw table is written last. A repair that stops on the way leaves its damage there,
so the next one finds it and does the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestat.plans import storage
from drivestat.plans.ingest import ingest
from drivestat.plans.pipeline import TablePaths
from drivestat.plans.refresh import replace_files
from drivestat.schemas import CLEANED_SCHEMA, DEFAULT_WINDOW_END, DEFAULT_WINDOW_START, FILE_KEY, RAW_SCHEMA
from drivestat.session import work_dir
from drivestat.sources import stores, zip_archives

_VALUES = [name for name in RAW_SCHEMA.fieldNames() if name not in FILE_KEY]


def _row_hash() -> Column:
    """A hash of the row's values; a NULL changes it by its place."""
    return F.xxhash64(*_VALUES, *[F.isnull(name) for name in _VALUES])


def _file_contents(rows: DataFrame, prefix: str) -> DataFrame:
    """Per file: its number of rows, two sums over the halves of their hashes, and the
    months in which it has rows.

    The rows are first counted and summed per file and month: a task that gathered a set
    of months from the rows themselves would have to sort them all."""
    by_month = rows.select(*FILE_KEY, storage.PARTITION_COLUMN, _row_hash().alias("hash")).groupBy(
        *FILE_KEY, storage.PARTITION_COLUMN
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned("hash", 32)).alias("high"),
    )
    return by_month.groupBy(*FILE_KEY).agg(
        F.sum("n_rows").alias(f"{prefix}_rows"),
        F.struct(F.sum("low"), F.sum("high")).alias(f"{prefix}_sums"),
        F.collect_set(storage.PARTITION_COLUMN).alias(f"{prefix}_months"),
    )


def damaged_files(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The files whose rows differ between two raw tables that carry ``month``:
    ``archive, file_path, expected_rows, stored_rows, months``."""
    both = _file_contents(expected, "expected").join(_file_contents(stored, "stored"), list(FILE_KEY), "full")
    same = F.col("expected_rows").eqNullSafe(F.col("stored_rows")) & F.col("expected_sums").eqNullSafe(
        F.col("stored_sums")
    )
    nowhere = F.array().cast("array<date>")
    return both.filter(~same).select(
        *FILE_KEY,
        F.coalesce("expected_rows", F.lit(0)).alias("expected_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.array_union(F.coalesce("expected_months", nowhere), F.coalesce("stored_months", nowhere)).alias("months"),
    )


def repair_tables(
    spark: SparkSession,
    source: str,
    paths: TablePaths,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    bad_names: str = "fail",
) -> DataFrame:
    """Make the tables at ``paths`` hold exactly what the archives under ``source`` give.

    Returns the files that were mended: ``archive, file_path``, their rows in the source
    (``expected_rows``) and in the raw table before (``stored_rows``), 0 if none. If
    there are none, nothing is written. A missing table counts as an empty one. The
    cleaned table is expected to be made from the raw one as it was; after a stopped
    cleaning run, finish that one first (``pipeline.resume_cleaning``).
    """
    folder = work_dir(spark, "repair")
    members, lines = zip_archives.read_archives(spark, source, f"{folder}/lines")
    raw = ingest(members, lines, f"{folder}/status", start, end, bad_names=bad_names).raw
    if not stores.exists(spark, paths.raw):
        storage.replace_raw(spark.createDataFrame([], RAW_SCHEMA), paths.raw)
    if not stores.exists(spark, paths.cleaned):
        storage.replace_cleaned(spark.createDataFrame([], CLEANED_SCHEMA), paths.cleaned)

    stored = storage.read_raw(spark, paths.raw, with_partition=True)
    # Stored before the tables change, since it is found by comparing them.
    damaged_files(storage.with_month(raw), stored).write.parquet(f"{folder}/damaged")
    damaged = spark.read.parquet(f"{folder}/damaged")
    months = sorted(r[0] for r in damaged.select(F.explode("months")).distinct().collect())
    if months:
        keys = damaged.select(*FILE_KEY)
        replace_files(spark, paths, keys, raw.join(keys, list(FILE_KEY), "left_semi"), months)
    return damaged.drop("months")

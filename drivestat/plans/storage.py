"""Stored tables: the raw and cleaned tables, rejects, and CSV reports.

Both tables are Parquet partitioned by ``month`` (the first day of the date's
month). Appends go through Spark's commit protocol, so a job's files become
visible together at job commit, never in part. The cleaned table is rewritten
month by month with dynamic partition overwrite: a re-run replaces each month
it touches whole and leaves the others as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivestat.functions.dates import month_start
from drivestat.schemas import (
    CLEANED_SCHEMA,
    RAW_SCHEMA,
    REJECTS_SCHEMA,
    REPORT_FOLDER_TIME_FORMAT,
)

PARTITION_COLUMN = "month"


def with_month(rows: DataFrame) -> DataFrame:
    """Adds the ``month`` partition key from ``date``."""
    return rows.withColumn(PARTITION_COLUMN, month_start("date"))


def dealt_by_month(rows: DataFrame) -> DataFrame:
    """Rows with their ``month``, dealt over tasks by it; Spark splits large months.

    A write by month then leaves few files in each month, and a task sorts only the
    rows dealt to it, however many the task that read them holds.
    """
    return with_month(rows).hint("rebalance", PARTITION_COLUMN)


def _with_partition_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])


def append_raw(raw: DataFrame, path: str) -> None:
    """Append raw rows to the raw table, creating it when absent.

    Scan tasks read whole files and a file has one date, so each task writes
    into few month folders without any shuffle before the write.
    """
    rows = with_month(raw.select(*RAW_SCHEMA.fieldNames()))
    rows.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def replace_raw(raw: DataFrame, path: str) -> None:
    """Write the raw table from empty: earlier rows and months are dropped."""
    rows = dealt_by_month(raw.select(*RAW_SCHEMA.fieldNames()))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_raw(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """The raw table; ``month`` is kept only when asked for."""
    schema = _with_partition_field(RAW_SCHEMA)
    # Tables written by a stream hold a second partition level per batch;
    # only the table's own columns are kept.
    table = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if with_partition:
        return table
    return table.drop(PARTITION_COLUMN)


def read_raw_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Raw rows with ``start <= date < end``.

    A filter on ``date`` alone does not prune ``month`` folders, so the same
    range is also stated on the partition column.
    """
    table = read_raw(spark, path, with_partition=True)
    month_cond = (F.col(PARTITION_COLUMN) >= month_start(F.lit(start))) & (
        F.col(PARTITION_COLUMN) < F.lit(end)
    )
    date_cond = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    return table.filter(month_cond & date_cond).drop(PARTITION_COLUMN)


def widen_to_months(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The half-open range ``[start, end)`` widened to whole calendar months."""
    first = start.replace(day=1)
    last = end - dt.timedelta(days=1)
    after = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, after


def write_raw_months(raw: DataFrame, path: str) -> None:
    """Replace, whole, every month present in ``raw``; keep the others."""
    _overwrite_months(raw.select(*RAW_SCHEMA.fieldNames()), path)


def _overwrite_months(rows: DataFrame, path: str) -> None:
    (
        with_month(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def write_cleaned_months(cleaned: DataFrame, path: str) -> None:
    """Replace, whole, every month present in ``cleaned``; keep the others.

    Dynamic partition overwrite stages the new files and swaps each touched
    month folder at commit, so readers never see a half-written month.
    """
    _overwrite_months(cleaned.select(*CLEANED_SCHEMA.fieldNames()), path)


def months_of(rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> set[dt.date]:
    """The months in which ``rows`` has dates, within ``[start, end)`` if given."""
    if start and end:
        rows = rows.filter((F.col("date") >= start) & (F.col("date") < end))
    return {r[0] for r in rows.select(month_start("date")).distinct().collect()}


def empty_months(spark: SparkSession, path: str, schema: T.StructType, months: set[dt.date]) -> None:
    """Replace the given months of the table at ``path`` by empty ones."""
    nothing = spark.createDataFrame([], schema)
    for month in sorted(months):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={month}")


def replace_cleaned(cleaned: DataFrame, path: str) -> None:
    """Write the cleaned table from empty (static overwrite)."""
    rows = with_month(cleaned.select(*CLEANED_SCHEMA.fieldNames()))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_cleaned(
    spark: SparkSession, path: str, columns: tuple[str, ...] = ("date", "model", "failure"),
    with_partition: bool = False,
) -> DataFrame:
    """The cleaned table, reading only ``columns`` (Parquet column pruning)."""
    schema = _with_partition_field(CLEANED_SCHEMA)
    table = spark.read.schema(schema).parquet(path)
    wanted = list(columns) + ([PARTITION_COLUMN] if with_partition else [])
    return table.select(*wanted)


def write_rejects(rejects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the rejected files with their reasons."""
    rejects.select(*REJECTS_SCHEMA.fieldNames()).write.mode(mode).parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def with_surrogate_id(rows: DataFrame) -> DataFrame:
    """Adds ``id``: a 64-bit integer, unique on every row, neither dense nor
    ordered (the partition index in the high bits, the row in the low)."""
    return rows.select(F.monotonically_increasing_id().alias("id"), *rows.columns)


def report_folder(out_dir: str, kind: str, run_time: dt.datetime) -> str:
    """``<out>/<kind>_summary_<run time>`` for one report of one run."""
    return f"{out_dir.rstrip('/')}/{kind}_summary_{run_time.strftime(REPORT_FOLDER_TIME_FORMAT)}"


def write_report_csv(report: DataFrame, out_dir: str, kind: str, run_time: dt.datetime) -> str:
    """Write a report as a CSV folder with a header line and return its path.

    Only a folder of exactly this name is replaced; earlier runs' folders stay.
    Text holding commas or quotes is double-quoted with quotes doubled. An
    empty report still writes a header.
    """
    path = report_folder(out_dir, kind, run_time)
    # A report has one row per key (a date, or a year and brand), so it is
    # small whatever the input size; one file per report folder.
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report folder back with its header."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )

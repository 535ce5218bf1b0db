"""The whole analysis run: ingest, clean, then the chosen reports.

A run starts from empty tables (the raw table is rewritten and the cleaned
table rebuilt), so a run over the current archives leaves nothing of earlier
runs and a second run gives the same tables. Reports are chosen from the
request's ``analysis_types``; each chosen report is written as a CSV folder
named by its kind and the run time. Any error propagates and fails the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivestat.operators import audit, cleaning, discovery, reports, validation
from drivestat.plans import storage
from drivestat.plans.ingest import ingest
from drivestat.schemas import CLEANED_SCHEMA, DEFAULT_WINDOW_END, DEFAULT_WINDOW_START
from drivestat.sources import stores


def choose_reports(analysis_types: Iterable[str | None] | None = None) -> list[str]:
    """Reports a run produces.

    Names match exactly (case and spaces count). With both ``daily`` and
    ``yearly``: both. With ``yearly`` but not ``daily``: yearly. Anything else,
    an empty list included: daily. With no list at all: both.
    """
    if analysis_types is None:
        return ["daily", "yearly"]
    names = set(analysis_types)
    if "yearly" in names and "daily" in names:
        return ["daily", "yearly"]
    if "yearly" in names:
        return ["yearly"]
    return ["daily"]


def _contains(types: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(types, F.lit(name)), F.lit(False))


def choose_reports_table(requests: DataFrame) -> DataFrame:
    """One row per request and chosen report: ``run_id, report``.

    A NULL list is treated as absent from the request and gives the daily
    report, as an empty list does; unknown names, NULL elements and repeats
    change nothing.
    """
    types = F.col("analysis_types")
    daily, yearly = _contains(types, "daily"), _contains(types, "yearly")
    chosen = (
        F.when(daily & yearly, F.array(F.lit("daily"), F.lit("yearly")))
        .when(yearly, F.array(F.lit("yearly")))
        .otherwise(F.array(F.lit("daily")))
    )
    return requests.select("run_id", F.explode(chosen).alias("report"))


@dataclass
class TablePaths:
    """Where one run keeps its tables and reports."""

    raw: str
    cleaned: str
    rejects: str
    audit: str
    reports: str

    @classmethod
    def under(cls, root: str) -> "TablePaths":
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            cleaned=f"{root}/cleaned",
            rejects=f"{root}/rejects",
            audit=f"{root}/audit",
            reports=f"{root}/reports",
        )

    def audit_table(self, name: str) -> str:
        return f"{self.audit}/{name}"


@dataclass
class RunResult:
    """What a run wrote: the report DataFrames over the stored cleaned table, and the
    report folders, by kind."""

    reports: dict[str, DataFrame] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)


REPORT_STACK_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("drive_count", T.LongType(), True),
        T.StructField("drive_failures", T.LongType(), True),
    ]
)


def ingest_tables(
    spark: SparkSession,
    members: DataFrame,
    lines: DataFrame,
    paths: TablePaths,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    check_archive: bool = True,
    bad_names: str = "fail",
) -> None:
    """Load the source into a raw table rewritten from empty.

    Member names are checked before anything is written. The per-file status
    (one small row per file: its first problem, and whether it is listed) is
    computed once and stored; the rejects table and the raw write both read
    it, so the lines are aggregated once and scanned once more for the rows.
    The per-file audit (window, rejection, rows loaded) comes from the stored
    listing-sized tables, not from the raw rows.
    """
    parts = ingest(
        members, lines, paths.audit_table("file_status"), start, end,
        check_archive=check_archive, bad_names=bad_names,
    )
    storage.write_rejects(parts.rejects, paths.rejects)
    storage.replace_raw(parts.raw, paths.raw)
    counts = audit.file_load_counts(
        discovery.with_file_date(parts.discovered),
        storage.read_rejects(spark, paths.rejects),
        validation.loaded_counts(parts.status),
        start,
        end,
    )
    counts.write.mode("overwrite").parquet(paths.audit_table("file_load_counts"))


def clean_tables(
    spark: SparkSession,
    paths: TablePaths,
    months_per_job: int | None = None,
) -> None:
    """Rebuild the cleaned table from the stored raw table, from empty, and
    record the row counts of each stage, the stored cleaned table being the
    report input.

    By default one job cleans every month. With ``months_per_job`` the table
    is emptied and then rebuilt that many months per job, which bounds the
    shuffle of each job on very large tables.
    """
    raw = storage.read_raw(spark, paths.raw)
    stored = storage.read_raw(spark, paths.raw, with_partition=True)
    # One value per month folder of the raw table.
    months = sorted(r[0] for r in stored.select(storage.PARTITION_COLUMN).distinct().collect())
    if months_per_job is None:
        storage.replace_cleaned(cleaning.clean_by_month_buckets(raw, len(months)), paths.cleaned)
    else:
        storage.replace_cleaned(spark.createDataFrame([], CLEANED_SCHEMA), paths.cleaned)
        for i in range(0, len(months), months_per_job):
            group = months[i : i + months_per_job]
            _, after = storage.widen_to_months(group[0], group[-1] + dt.timedelta(days=1))
            clean_range(spark, paths, group[0], after)
    stored = storage.read_cleaned(spark, paths.cleaned, ("date",))
    counts = audit.stage_row_counts(raw, stored)
    counts.write.mode("overwrite").parquet(paths.audit_table("stage_row_counts"))


def clean_range(
    spark: SparkSession,
    paths: TablePaths,
    start: dt.date,
    end: dt.date,
) -> None:
    """Clean the raw rows of ``[start, end)``, widened to whole months, and
    replace those months of the cleaned table; other months stay.

    Cleaning is per date, so a month's rows depend only on that month's raw
    rows and the write can replace it whole. Re-running a range rewrites the
    same rows, so a stopped run is resumed by running it again.
    """
    first, after = storage.widen_to_months(start, end)
    raw = storage.read_raw_range(spark, paths.raw, first, after)
    n_months = 12 * (after.year - first.year) + after.month - first.month
    storage.write_cleaned_months(cleaning.clean_by_month_buckets(raw, n_months), paths.cleaned)
    # A month without valid raw rows has no new rows that would replace its old ones.
    filled = storage.months_of(cleaning.valid_rows(raw))
    held = storage.months_of(storage.read_cleaned(spark, paths.cleaned, ("date",)), first, after)
    storage.empty_months(spark, paths.cleaned, CLEANED_SCHEMA, held - filled)


def build_tables(
    spark: SparkSession,
    members: DataFrame,
    lines: DataFrame,
    paths: TablePaths,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    check_archive: bool = True,
    bad_names: str = "fail",
) -> None:
    """Ingest into a raw table rewritten from empty, then rebuild the cleaned
    table from it."""
    ingest_tables(spark, members, lines, paths, start, end, check_archive=check_archive, bad_names=bad_names)
    clean_tables(spark, paths)


def write_reports(cleaned: DataFrame, chosen: Iterable[str], out_dir: str, run_time: dt.datetime) -> RunResult:
    """Write the chosen reports over cleaned rows as CSV folders; each reads only the
    columns that it needs."""
    makers = {"daily": reports.daily_summary, "yearly": reports.yearly_brand_summary}
    result = RunResult({kind: makers[kind](cleaned) for kind in chosen})
    for kind, report in result.reports.items():
        result.folders[kind] = storage.write_report_csv(report, out_dir, kind, run_time)
    return result


def run_drive_analysis(
    spark: SparkSession,
    members: DataFrame,
    lines: DataFrame,
    paths: TablePaths,
    analysis_types: Iterable[str | None] | None = None,
    run_time: dt.datetime | None = None,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    check_archive: bool = True,
    bad_names: str = "fail",
) -> RunResult:
    """Run the whole job for one request and write the chosen reports.

    ``bad_names`` is ``'fail'`` (a misnamed CSV member stops the run before any
    write) or ``'reject'`` (it is listed in the rejects table).
    """
    run_time = run_time or dt.datetime.now()
    build_tables(spark, members, lines, paths, start, end, check_archive=check_archive, bad_names=bad_names)
    cleaned = storage.read_cleaned(spark, paths.cleaned)
    return write_reports(cleaned, choose_reports(analysis_types), paths.reports, run_time)


def stacked_reports(spark: SparkSession, result: RunResult) -> DataFrame:
    """The written reports read back and stacked into one DataFrame:
    ``report, date, year, brand, drive_count, drive_failures``."""
    from drivestat.schemas import DAILY_SCHEMA, YEARLY_SCHEMA

    parts = []
    if "daily" in result.folders:
        daily = storage.read_report_csv(spark, result.folders["daily"], DAILY_SCHEMA)
        parts.append(
            daily.select(
                F.lit("daily").alias("report"),
                "date",
                F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("string").alias("brand"),
                "drive_count",
                "drive_failures",
            )
        )
    if "yearly" in result.folders:
        yearly = storage.read_report_csv(spark, result.folders["yearly"], YEARLY_SCHEMA)
        parts.append(
            yearly.select(
                F.lit("yearly").alias("report"),
                F.lit(None).cast("date").alias("date"),
                "year",
                "brand",
                F.lit(None).cast("bigint").alias("drive_count"),
                "drive_failures",
            )
        )
    if not parts:
        return spark.createDataFrame([], REPORT_STACK_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_cleaning(spark: SparkSession, paths: TablePaths) -> None:
    """Finish a cleaning run that stopped part way.

    Every month of the raw table's date range is cleaned again and replaces
    its month of the cleaned table whole, so a month a stopped run left
    half-written or written twice ends exactly right, and months already
    complete are rewritten with the same rows. Running it again changes
    nothing.
    """
    raw = storage.read_raw(spark, paths.raw).select("date")
    if raw.isEmpty() or not stores.exists(spark, paths.cleaned):
        # The stopped run may not have come to the cleaned table; without raw rows
        # that table is empty, whatever the run left.
        storage.replace_cleaned(spark.createDataFrame([], CLEANED_SCHEMA), paths.cleaned)
    if raw.isEmpty():
        return
    # Months that only the cleaned table holds are covered too, so that they end empty.
    dates = raw.union(storage.read_cleaned(spark, paths.cleaned, ("date",)))
    extent = dates.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    clean_range(spark, paths, extent["first"], extent["last"] + dt.timedelta(days=1))

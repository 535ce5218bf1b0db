"""Queries over a drive-status catalog: two Parquet tables in one folder.

``snapshot_files``  one row per archive member: ``archive, file_path, header,
                    arrived_at`` (the member listing, with arrival times)
``drive_days``      one row per CSV data line of a member, fields unquoted:
                    ``archive, file_path, date_field, serial_number, model,
                    capacity_bytes, failure, smart_fields``
``run_requests``    one row per requested run: ``run_id, requested_at,
                    analysis_types``

The catalog holds exactly what the archives hold, already split into fields,
so every step from discovery to the reports can run on it directly; the
archive and folder readers in ``drivestat.sources`` feed the same operators.
Each function takes the session and the catalog folder and returns a lazy
DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestat.functions.text import empty_to_null as null_if_empty, parse_int32
from drivestat.operators import archive_copies, audit, cleaning, discovery, fleet, forecast, lifetimes, periods
from drivestat.operators import reports, smart, validation
from drivestat.plans import pipeline, storage
from drivestat.plans.ingest import Ingested, ingest
from drivestat.schemas import (
    CLEANED_SCHEMA,
    DEFAULT_WINDOW_END,
    DEFAULT_WINDOW_START,
    FILE_KEY,
    YEARLY_SCHEMA,
)
from drivestat.session import work_dir
from drivestat.sources.table_lines import lines_from_table


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/snapshot_files.parquet")


def drive_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/drive_days.parquet")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/run_requests.parquet")


def members(spark: SparkSession, folder: str) -> DataFrame:
    """The member listing, one row per ``(archive, file_path)``; repeated
    listing rows of one member collapse."""
    return snapshot_files(spark, folder).select(*FILE_KEY).dropDuplicates(list(FILE_KEY))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV data lines in the package's lines shape."""
    return lines_from_table(drive_days(spark, folder))


def ingested(
    spark: SparkSession,
    folder: str,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
) -> Ingested:
    status = f"{work_dir(spark, 'status')}/file_status"
    return ingest(members(spark, folder), lines(spark, folder), status, start, end)


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).raw


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(raw(spark, folder))


def deduped(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.deduplicate(cleaning.valid_rows(raw(spark, folder)))


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, file_path, header`` of every member, once."""
    return snapshot_files(spark, folder).groupBy(*FILE_KEY).agg(F.min("header").alias("header"))


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of the loaded files with their SMART fields: ``archive,
    file_path, date, serial_number, model, failure, smart_fields``."""
    days = drive_days(spark, folder).select(*FILE_KEY, "serial_number", "model", "failure", "smart_fields")
    accepted = validation.reject_bad_files(validation.read_lines(days), ingested(spark, folder).dropped)
    rows = accepted.select(
        *FILE_KEY,
        F.col("file_date").alias("date"),
        null_if_empty("serial_number").alias("serial_number"),
        null_if_empty("model").alias("model"),
        parse_int32("failure").alias("failure"),
        "smart_fields",
    )
    return cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(rows))


def extent(parts: Ingested) -> DataFrame:
    """First and last date of the raw rows, from the loaded files: all rows of a
    file have its date."""
    files = discovery.with_file_date(validation.loaded_counts(parts.status))
    return periods.date_extent(files.withColumnRenamed("file_date", "date"))


def intervals(parts: Ingested) -> DataFrame:
    return periods.month_intervals(extent(parts))


# Discovery and file dates ---------------------------------------------------


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.file_discovery(members(spark, folder))


def archive_junk_filter(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.archive_junk_filter(members(spark, folder))


def date_from_file_name(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.date_from_file_name(members(spark, folder))


def ingest_date_window(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.ingest_date_window(file_discovery(spark, folder))


def bad_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.bad_file_names(file_discovery(spark, folder))


def file_order(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.file_order(file_discovery(spark, folder))


def late_files(spark: SparkSession, folder: str, lateness_days: int = 2) -> DataFrame:
    arrivals = snapshot_files(spark, folder).select(*FILE_KEY, "arrived_at")
    return discovery.late_files(ingest_date_window(spark, folder), arrivals, lateness_days)


# Field rules and rejection --------------------------------------------------


def failure_cast(spark: SparkSession, folder: str) -> DataFrame:
    return validation.failure_cast(drive_days(spark, folder))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return validation.empty_to_null_rows(drive_days(spark, folder))


def date_format_filter(spark: SparkSession, folder: str) -> DataFrame:
    rows = drive_days(spark, folder).select("archive", "file_path", "date_field")
    return cleaning.date_format_filter(rows, "date_field")


def classify_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.classify_brand(drive_days(spark, folder).select("model"))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).rejects


def reject_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of good files, with their original texts.

    The member rules and the window are narrow filters on each line's key;
    the lines then meet only the small table of dropped file keys.
    """
    parts = ingested(spark, folder)
    days = drive_days(spark, folder).select(*FILE_KEY, "serial_number", "model", "failure")
    read = validation.read_lines(days)
    return validation.reject_bad_files(read, parts.dropped).select(
        *FILE_KEY, "serial_number", "model", "failure"
    )


def file_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = ingested(spark, folder)
    dated = discovery.with_file_date(parts.discovered)
    return audit.file_load_counts(
        dated,
        parts.rejects,
        validation.loaded_counts(parts.status),
        DEFAULT_WINDOW_START,
        DEFAULT_WINDOW_END,
    )


def file_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.file_date_mismatch(ingested(spark, folder).accepted)


def surrogate_id(spark: SparkSession, folder: str) -> DataFrame:
    return storage.with_surrogate_id(raw(spark, folder))


# Cleaning steps -------------------------------------------------------------


def column_projection(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.column_projection(raw(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(column_projection(spark, folder))


def failure_domain_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.failure_domain_filter(drop_incomplete_rows(spark, folder))


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    return deduped(spark, folder)


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extract_year(cleaned(spark, folder))


def date_extent(spark: SparkSession, folder: str) -> DataFrame:
    return extent(ingested(spark, folder))


def month_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals(ingested(spark, folder))


# Reports and audits ---------------------------------------------------------


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(cleaned(spark, folder))


def yearly_brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_brand_summary(cleaned(spark, folder))


def yearly_brand_models(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_brand_models(cleaned(spark, folder))


def yearly_brand_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_brand_pivot(yearly_brand_summary(spark, folder))


def daily_brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_brand_summary(cleaned(spark, folder))


def report_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.report_preview(yearly_brand_summary(spark, folder), ("year", "brand"), n)


def site_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.site_daily_summary(raw(spark, folder))


def annual_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.annual_failure_rates(cleaning.valid_rows(raw(spark, folder)))


def site_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a site has no cleaned rows, and its rejected files then."""
    parts = ingested(spark, folder)
    site = reports.site_of("archive").alias("site")
    valid = cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(parts.raw))
    rejected = discovery.with_file_date(parts.rejects).select(site, F.col("file_date").alias("date"))
    return lifetimes.report_gaps(valid.select(site, "date"), rejected)


def brand_survival(spark: SparkSession, folder: str) -> DataFrame:
    return lifetimes.brand_survival(lifetimes.drive_lives(deduped(spark, folder)))


def _smart_fields(spark: SparkSession, folder: str, store: str) -> tuple[DataFrame, DataFrame]:
    """What the SMART fields of each file hold, and the numbered attributes.

    Both are stored, so that Spark knows their size when it joins the lines with them.
    """
    named = headers(spark, folder)
    smart.numbered_attributes(named).write.parquet(f"{store}/attributes")
    attributes = spark.read.parquet(f"{store}/attributes")
    smart.file_fields(named, attributes).write.parquet(f"{store}/fields")
    return spark.read.parquet(f"{store}/fields"), attributes


def smart_failure_signs(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each SMART attribute is above zero before a failure."""
    return smart.failure_signs(valid_lines(spark, folder), *_smart_fields(spark, folder, work_dir(spark, "smart")))


def smart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every drive's SMART readings as a stored table of value changes, read back."""
    store = work_dir(spark, "smart-history")
    history = smart.value_history(valid_lines(spark, folder), *_smart_fields(spark, folder, store), drive_days(spark, folder).count())
    history.write.parquet(f"{store}/history")
    return spark.read.parquet(f"{store}/history")


def fleet_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's drives in service, joined, failed and withdrawn, month by month."""
    valid = cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(raw(spark, folder)))
    return fleet.fleet_turnover(valid.select(reports.site_of("archive").alias("site"), "date", "serial_number", "failure"))


def spare_drive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How many drives of each model are expected to fail in each quarter from 2021 on,
    and how many did. The counts by quarter are stored, since the forecast reads them twice."""
    path = f"{work_dir(spark, 'spares')}/at_risk"
    fleet.quarters_at_risk(cleaning.valid_rows(raw(spark, folder)), dt.date(2023, 10, 1)).write.parquet(path)
    return fleet.spare_drive_forecast(spark.read.parquet(path), dt.date(2021, 1, 1))


def archive_copy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The drive lines that re-issued and backup archives add or lack."""
    path = f"{work_dir(spark, 'copies')}/compared"
    csv_members = discovery.archive_junk_filter(members(spark, folder)).filter(F.endswith("file_path", F.lit(".csv")))
    archive_copies.copied_members(csv_members).write.parquet(path)
    return archive_copies.copy_differences(drive_days(spark, folder), spark.read.parquet(path))


def failure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each drive's risk of failing within 30 days, for every month from 2022 on,
    learned from the years before. What is known of each drive and month is stored
    first, since learning and rating both read it, and so is what was learned."""
    lines = valid_lines(spark, folder)
    store = work_dir(spark, "forecast")
    facts = forecast.monthly_facts(lines.join(headers(spark, folder), list(FILE_KEY)), drive_days(spark, folder).count())
    forecast.with_outcomes(facts, lifetimes.first_failures(lines)).write.parquet(f"{store}/months")
    months = spark.read.parquet(f"{store}/months")
    start = dt.date(2022, 1, 1)
    forecast.learned_odds(months, start).write.parquet(f"{store}/odds")
    return forecast.failure_forecast(months, spark.read.parquet(f"{store}/odds"), start, dt.date(2023, 9, 1))


def failure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return audit.failure_histogram(cleaned(spark, folder))


def monthly_failure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    parts = ingested(spark, folder)
    return audit.monthly_failure_histogram(cleaning.clean(parts.raw), intervals(parts))


def interval_clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = ingested(spark, folder)
    return audit.interval_clean_counts(parts.raw, cleaning.clean(parts.raw), intervals(parts))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stage_row_counts(raw(spark, folder))


def conflicting_flag_drive_days(spark: SparkSession, folder: str) -> DataFrame:
    return audit.conflicting_flag_drive_days(cleaning.valid_rows(raw(spark, folder)))


def multi_model_drive_days(spark: SparkSession, folder: str) -> DataFrame:
    return audit.multi_model_drive_days(cleaning.valid_rows(raw(spark, folder)))


def dedup_losses_per_date(spark: SparkSession, folder: str) -> DataFrame:
    return audit.dedup_losses_per_date(cleaning.valid_rows(raw(spark, folder)))


def choose_reports(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.choose_reports_table(run_requests(spark, folder))



# Stored tables and whole runs -----------------------------------------------
#
# These jobs write tables. Each call works in a new folder under the session's
# checkpoint folder (see ``drivestat.session``) and returns the stored result
# read back, lazily.


def _run_paths(spark: SparkSession, name: str) -> pipeline.TablePaths:
    return pipeline.TablePaths.under(work_dir(spark, name))


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table after an ingest of the catalog, read back without ``month``."""
    paths = _run_paths(spark, "ingest")
    pipeline.ingest_tables(spark, members(spark, folder), lines(spark, folder), paths)
    return storage.read_raw(spark, paths.raw)


def clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned table after an ingest and a full cleaning, read back."""
    paths = _run_paths(spark, "clean")
    pipeline.build_tables(spark, members(spark, folder), lines(spark, folder), paths)
    return storage.read_cleaned(spark, paths.cleaned)


def raw_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """A raw table created by the append of the ingested rows, read back with
    its ``month`` partition column."""
    path = f"{work_dir(spark, 'raw-append')}/raw"
    storage.append_raw(raw(spark, folder), path)
    return storage.read_raw(spark, path, with_partition=True)


def date_range_tables(spark: SparkSession, folder: str) -> pipeline.TablePaths:
    """A run folder holding the ingested raw table and no cleaned table."""
    paths = _run_paths(spark, "range")
    pipeline.ingest_tables(spark, members(spark, folder), lines(spark, folder), paths)
    return paths


def date_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw rows from the start of the first month interval to the end
    of the last, reading only the months in between."""
    paths = date_range_tables(spark, folder)
    spans = periods.month_intervals(periods.date_extent(storage.read_raw(spark, paths.raw)))
    bounds = spans.agg(F.min("start_date"), F.max("end_date")).first()
    rows = storage.read_raw_range(spark, paths.raw, *bounds)
    return rows.select("date", "serial_number", "model", "failure")


def daily_updates_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of daily counts that changed with each quarter's arrivals, stored
    by quarter and read back."""
    arrived = F.timestamp_seconds(F.min(F.unix_seconds("arrived_at")))
    arrivals = snapshot_files(spark, folder).groupBy(*FILE_KEY).agg(arrived.alias("arrived_at"))
    path = f"{work_dir(spark, 'updates')}/daily_updates"
    log = reports.daily_updates(raw(spark, folder), arrivals)
    log.repartition("batch_start").write.partitionBy("batch_start").parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*log.columns)


def cleaned_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table after writing the first month interval and then the
    range of all intervals, read back with ``month``.

    The second write covers the first interval's months again, which must
    change nothing, and adds every other month.
    """
    paths = date_range_tables(spark, folder)
    stored = storage.read_raw(spark, paths.raw)
    spans = periods.month_intervals(periods.date_extent(stored))
    bounds = spans.agg(
        F.min("start_date").alias("first_start"),
        F.min("end_date").alias("first_end"),
        F.max("end_date").alias("last_end"),
    ).first()
    if bounds["first_start"] is not None:
        pipeline.clean_range(spark, paths, bounds["first_start"], bounds["first_end"])
        pipeline.clean_range(spark, paths, bounds["first_start"], bounds["last_end"])
    else:
        # No raw rows, hence no interval: the table exists and is empty.
        storage.replace_cleaned(spark.createDataFrame([], CLEANED_SCHEMA), paths.cleaned)
    return storage.read_cleaned(spark, paths.cleaned, with_partition=True)


def cleaned_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cleaned table, read once with the report columns."""
    paths = _run_paths(spark, "scan")
    pipeline.build_tables(spark, members(spark, folder), lines(spark, folder), paths)
    return storage.read_cleaned(spark, paths.cleaned, ("date", "model", "failure"))


def csv_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report written as a CSV folder and read back."""
    out = work_dir(spark, "reports")
    path = storage.write_report_csv(
        yearly_brand_summary(spark, folder), out, "yearly", dt.datetime.now()
    )
    return storage.read_report_csv(spark, path, YEARLY_SCHEMA)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table after a run over tables left by an earlier run.

    The earlier run used a wider ingest window, so its tables hold months the
    current run must not keep; the current run rebuilds both tables from
    empty.
    """
    paths = _run_paths(spark, "refresh")
    wide_start, wide_end = dt.date(1900, 1, 1), dt.date(2999, 12, 31)
    pipeline.build_tables(
        spark, members(spark, folder), lines(spark, folder), paths, wide_start, wide_end
    )
    pipeline.build_tables(spark, members(spark, folder), lines(spark, folder), paths)
    return storage.read_cleaned(spark, paths.cleaned)


def run_drive_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports of one run with no report list, read back from their CSV
    folders and stacked."""
    paths = _run_paths(spark, "run")
    result = pipeline.run_drive_analysis(
        spark, members(spark, folder), lines(spark, folder), paths
    )
    return pipeline.stacked_reports(spark, result)

"""Counts and data-quality findings, kept as tables rather than log lines.

Every operator here pre-aggregates before it shuffles: per-date or per-file
counts are computed in the scan stage, and joins with interval or member
listings happen on those small results, never on the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.operators.cleaning import CLEANING_COLUMNS
from drivestat.operators.periods import interval_days
from drivestat.schemas import FILE_KEY


def failure_histogram(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per failure value present."""
    return cleaned.groupBy("failure").agg(F.count(F.lit(1)).alias("row_count"))


def monthly_failure_histogram(cleaned: DataFrame, intervals: DataFrame) -> DataFrame:
    """Cleaned rows per month interval and failure value present.

    Rows are first counted per ``(date, failure)``; the few thousand counts
    are then matched to intervals by an equi-join on the date.
    """
    per_day = cleaned.groupBy("date", "failure").agg(F.count(F.lit(1)).alias("n"))
    matched = per_day.join(interval_days(intervals), "date")
    return matched.groupBy("start_date", "failure").agg(
        F.sum("n").cast("bigint").alias("row_count")
    )


def interval_clean_counts(
    raw: DataFrame, cleaned: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Per interval: raw rows read and cleaned rows written; 0 and 0 when an
    interval holds no rows."""
    raw_days = raw.groupBy("date").agg(F.count(F.lit(1)).alias("raw_n"))
    clean_days = cleaned.groupBy("date").agg(F.count(F.lit(1)).alias("clean_n"))
    days = interval_days(intervals)
    joined = days.join(raw_days, "date", "left").join(clean_days, "date", "left")
    return joined.groupBy("start_date", "end_date").agg(
        F.coalesce(F.sum("raw_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("clean_n"), F.lit(0)).cast("bigint").alias("cleaned_rows"),
    )


def stage_row_counts(raw: DataFrame, report_input: DataFrame | None = None) -> DataFrame:
    """Row counts per stage: raw, complete, valid, deduplicated, cleaned and
    report_input, as one row per stage.

    The first three are plain counts over the raw rows. Cleaning drops only a
    column after de-duplication, so the last three are equal: they count the
    stored cleaned table ``report_input`` where it is given, and otherwise the
    distinct valid quadruples (one shuffle on the quadruple hash).
    """
    complete = None
    for name in CLEANING_COLUMNS:
        test = F.col(name).isNotNull()
        complete = test if complete is None else complete & test
    valid = complete & F.col("failure").isin(0, 1)
    quad = F.when(valid, F.struct(*CLEANING_COLUMNS))
    before = {"raw": F.count(F.lit(1)), "complete": F.count_if(complete), "valid": F.count_if(valid)}
    after = ("deduplicated", "cleaned", "report_input")
    if report_input is None:
        return _stages(raw, before | dict.fromkeys(after, F.count_distinct(quad)))
    return _stages(raw, before).unionByName(_stages(report_input, dict.fromkeys(after, F.count(F.lit(1)))))


def _stages(rows: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """One row per stage with its count, all taken in one pass over ``rows``."""
    counted = rows.agg(*[count.alias(stage) for stage, count in counts.items()])
    pairs = [part for stage in counts for part in (F.lit(stage), F.col(stage))]
    return counted.select(F.stack(F.lit(len(counts)), *pairs).alias("stage", "row_count"))


def file_load_counts(
    dated_members: DataFrame, rejects: DataFrame, loaded: DataFrame, start, end
) -> DataFrame:
    """Per discovered member with a valid date: whether it is in the window,
    whether it was rejected, and how many raw rows it loaded.

    ``dated_members`` is the discovery listing with ``file_date``; members with
    no valid date are left out. ``loaded`` holds the rows loaded per file
    (from the ingest's per-file status), so every join is between per-file
    tables.
    """
    members = dated_members.filter(F.col("file_date").isNotNull())
    flagged = rejects.select(*FILE_KEY, F.lit(True).alias("is_rejected"))
    window = F.col("file_date").between(F.lit(start), F.lit(end))
    joined = members.join(flagged, list(FILE_KEY), "left").join(loaded, list(FILE_KEY), "left")
    return joined.select(
        "archive",
        "file_path",
        window.alias("in_window"),
        (window & F.coalesce(F.col("is_rejected"), F.lit(False))).alias("rejected"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def conflicting_flag_drive_days(valid: DataFrame) -> DataFrame:
    """Drive-days with both a 0 and a 1 row, over any model texts."""
    flags = valid.groupBy("date", "serial_number").agg(
        F.min("failure").alias("lo"), F.max("failure").alias("hi")
    )
    return flags.filter((F.col("lo") == 0) & (F.col("hi") == 1)).select("date", "serial_number")


def multi_model_drive_days(valid: DataFrame) -> DataFrame:
    """Drive-days whose serial appears under two or more model texts, with the
    sorted distinct texts.

    The first and last text tell which drive-days have several; only the texts
    of those few are collected.
    """
    day = ["date", "serial_number"]
    ends = valid.groupBy(*day).agg(F.min("model").alias("first"), F.max("model").alias("last"))
    several = ends.filter(F.col("first") != F.col("last")).select(*day)
    texts = valid.select(*day, "model").join(several, day, "left_semi")
    return texts.groupBy(*day).agg(F.array_sort(F.collect_set("model")).alias("models"))


def file_date_mismatch(accepted: DataFrame) -> DataFrame:
    """Accepted files with lines whose field 0 is not the file date written as
    ``YYYY-MM-DD``; a missing field 0 counts as different."""
    same = F.col("date_field") == F.date_format("file_date", "yyyy-MM-dd")
    differs = ~F.coalesce(same, F.lit(False))
    per_file = accepted.groupBy(*FILE_KEY, "file_date").agg(
        F.count_if(differs).alias("mismatched_lines")
    )
    return per_file.filter(F.col("mismatched_lines") > 0).select(
        "archive", "file_path", "file_date", F.col("mismatched_lines").cast("bigint")
    )


def dedup_losses_per_date(valid: DataFrame) -> DataFrame:
    """Per date: valid rows, rows left after de-duplication, rows removed.

    One shuffle counts each quadruple's repeats; a second, tiny one sums them
    per date.
    """
    repeats = valid.groupBy(*CLEANING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_date = repeats.groupBy("date").agg(
        F.sum("copies").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("rows_out"),
    )
    return per_date.select(
        "date", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed")
    )

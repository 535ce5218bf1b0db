"""Field parsing and whole-file rejection: from CSV lines to raw rows.

A file is bad when any of its lines is short (no failure field), has a failure
text that is not an integer, or holds a serial number or model over the length
limit. One bad line drops every line of its file; the same name in another
folder or archive is a different file. Out-of-range flags such as 2 or -1, and
empty fields, load and are dropped later by cleaning, one row at a time.

Only lines of listed members are read: lines whose ``(archive, file_path)``
is not in the windowed member listing are dropped with the bad files. Both
come from one per-file aggregate over the lines, so the line table is joined
only with a small table of dropped file keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.functions.dates import file_date_of
from drivestat.functions.text import empty_to_null, failure_is_bad, parse_int32
from drivestat.operators.discovery import archive_is_read, in_window, is_csv, is_junk
from drivestat.schemas import (
    DEFAULT_WINDOW_END,
    DEFAULT_WINDOW_START,
    FILE_KEY,
    MAX_TEXT_LENGTH,
    REASON_BAD_FAILURE,
    REASON_SHORT_LINE,
    REASON_TOO_LONG,
)


def failure_cast(line_rows: DataFrame, failure: str = "failure") -> DataFrame:
    """Each line's failure text with its 32-bit integer value and a bad flag.

    ``failure_int`` is NULL unless the text is an integer; ``bad`` is true for
    a non-empty non-integer, false for ``''`` and integers, NULL for NULL.
    """
    return line_rows.select(
        "archive",
        "file_path",
        F.col(failure).alias("failure"),
        parse_int32(failure).alias("failure_int"),
        failure_is_bad(failure).alias("bad"),
    )


def empty_to_null_rows(line_rows: DataFrame) -> DataFrame:
    """Serial and model texts with the empty string turned into NULL."""
    return line_rows.select(
        "archive",
        "file_path",
        empty_to_null("serial_number").alias("serial_number"),
        empty_to_null("model").alias("model"),
    )


def read_lines(
    lines: DataFrame,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    check_archive: bool = True,
) -> DataFrame:
    """Lines of the members the ingest reads, with their ``file_date``.

    Applies the member rules (read archive, no junk folder, ``.csv`` name) and
    the date window to each line's own key, so no join with a listing is
    needed: the filter is narrow and fuses into the scan stage. Stored lines that
    already have their ``file_date`` keep it.
    """
    keep = (~is_junk("file_path")) & is_csv("file_path")
    if check_archive:
        keep = archive_is_read("archive") & keep
    dated = lines.filter(keep)
    if "file_date" not in lines.columns:
        dated = dated.withColumn("file_date", file_date_of("file_path"))
    return dated.filter(in_window("file_date", start, end))


# Reasons a line makes its file bad, in order of precedence: a file is
# rejected with the first reason any of its lines has.
REASONS_IN_ORDER = (REASON_BAD_FAILURE, REASON_SHORT_LINE, REASON_TOO_LONG)


def line_problem_rank(max_length: int = MAX_TEXT_LENGTH) -> F.Column:
    """The 1-based position in ``REASONS_IN_ORDER`` of the line's problem, or
    NULL for a good line. An integer, so the per-file minimum runs as a hash
    aggregate."""
    short = ~F.col("has_failure")
    bad_failure = F.col("failure_text").isNotNull() & parse_int32("failure_text").isNull()
    too_long = F.coalesce(F.length("serial_number") > max_length, F.lit(False)) | F.coalesce(
        F.length("model") > max_length, F.lit(False)
    )
    rank = {reason: i for i, reason in enumerate(REASONS_IN_ORDER, start=1)}
    # A line has one problem: a short line is only short, whatever else.
    return (
        F.when(short, rank[REASON_SHORT_LINE])
        .when(bad_failure, rank[REASON_BAD_FAILURE])
        .when(too_long, rank[REASON_TOO_LONG])
    )


def reason_of_rank(rank: F.Column) -> F.Column:
    """The reason text of a rank from :func:`line_problem_rank`."""
    out = F.lit(None).cast("string")
    for i, reason in reversed(list(enumerate(REASONS_IN_ORDER, start=1))):
        out = F.when(rank == i, reason).otherwise(out)
    return out


def file_problems(read: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """One row per file of ``read``: ``archive, file_path, reason, n_lines``,
    where ``reason`` is NULL for a good file and ``n_lines`` counts its lines.

    Partial aggregation keeps one row per file and task before the shuffle; a
    file's lines sit together in the scan, so the exchange is about one small
    row per file.
    """
    ranked = read.groupBy(*FILE_KEY).agg(
        F.min(line_problem_rank(max_length)).alias("rank"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return ranked.select(*FILE_KEY, reason_of_rank(F.col("rank")).alias("reason"), "n_lines")


def file_status(problems: DataFrame, listed: DataFrame) -> DataFrame:
    """Per file of the lines: ``archive, file_path, reason, listed, n_lines``.

    ``listed`` (one row per member key) is joined to the per-file problems,
    a join between two tables of one row per file.
    """
    flags = listed.select(*FILE_KEY).distinct().withColumn("listed", F.lit(True))
    joined = problems.join(flags, list(FILE_KEY), "left")
    return joined.select(
        *FILE_KEY,
        "reason",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "n_lines",
    )


def rejected_files(status: DataFrame) -> DataFrame:
    """Listed files with a bad line: ``archive, file_path, reason``."""
    return status.filter(F.col("listed") & F.col("reason").isNotNull()).select(
        *FILE_KEY, "reason"
    )


def loaded_counts(status: DataFrame) -> DataFrame:
    """Rows each loaded file puts in the raw table: ``archive, file_path,
    rows_loaded``. A listed file without problems loads every line."""
    return status.filter(F.col("listed") & F.col("reason").isNull()).select(
        *FILE_KEY, F.col("n_lines").alias("rows_loaded")
    )


def dropped_files(status: DataFrame) -> DataFrame:
    """Keys of the files whose lines do not load: bad files and files that
    are not listed members."""
    return status.filter(~F.col("listed") | F.col("reason").isNotNull()).select(*FILE_KEY)


def reject_bad_files(read: DataFrame, dropped: DataFrame) -> DataFrame:
    """Lines of the files that are not dropped, unchanged, repeats kept.

    ``dropped`` holds one small row per dropped file (a few percent of the
    files), so with adaptive execution the anti join becomes a broadcast once
    its measured size is under the broadcast threshold, and stays a
    sort-merge join above it.
    """
    return read.join(dropped.select(*FILE_KEY), list(FILE_KEY), "left_anti")


def raw_rows(accepted: DataFrame, *kept: str) -> DataFrame:
    """Raw rows from accepted lines: the file date, texts, integer failure, and the
    columns ``kept`` as they are."""
    return accepted.select(
        "archive",
        "file_path",
        F.col("file_date").alias("date"),
        "serial_number",
        "model",
        parse_int32("failure_text").alias("failure"),
        *kept,
    )

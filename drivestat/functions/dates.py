"""Dates taken from file names, and month keys for partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file date is the base name up to its first dot: a four-digit year, then a
# one- or two-digit month and day, separated by hyphens.
FILE_DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def file_date_of(path: Column | str) -> Column:
    """Date named by a member's base name, or NULL when it names no valid date.

    ``2019-1-2.csv`` is 2019-01-02 and ``2021-03-05.v2.csv`` is 2021-03-05;
    ``._2019-02-08.csv``, ``notes.csv`` and ``2019-02-30.csv`` give NULL.
    """
    stem = F.substring_index(base_name(path), ".", 1)
    # Evaluated for every line; a cast is several times faster than a date format.
    return F.when(stem.rlike(FILE_DATE_TEXT_PATTERN), stem.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """First day of the date's month: the partition key of stored tables."""
    return F.trunc(_col(date), "month")

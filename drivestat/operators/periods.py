"""Date extent of the raw table and the month intervals cleaning works on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_extent(raw: DataFrame) -> DataFrame:
    """One row ``(min_date, max_date)`` over all raw rows, before cleaning.

    A global aggregate: each task reduces its rows to two dates before the
    single-row merge. With no rows both values are NULL.
    """
    return raw.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def month_intervals(extent: DataFrame) -> DataFrame:
    """Consecutive half-open one-month intervals ``[start_date, end_date)``.

    The first starts at ``min_date``; each end is its start plus one calendar
    month (moved back to the month's last day when needed), and each next
    start is the previous end, so 2019-01-31 gives 01-31, 02-28, 03-28, ...
    Intervals are produced while ``start <= max_date``. The starts are folded
    with ``aggregate`` over a sequence as long as the month span plus two, an
    array of a few dozen dates, then exploded.
    """
    span = F.months_between("max_date", "min_date").cast("int") + F.lit(2)
    starts = F.aggregate(
        F.sequence(F.lit(1), span),
        F.array(F.col("min_date")),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    return (
        extent.filter(F.col("min_date").isNotNull())
        .select(F.explode(starts).alias("start_date"), "max_date")
        .filter(F.col("start_date") <= F.col("max_date"))
        .select("start_date", F.add_months("start_date", 1).alias("end_date"))
    )


def interval_days(intervals: DataFrame) -> DataFrame:
    """Every date of every interval: ``(start_date, end_date, date)``.

    Turns the range condition ``start_date <= date < end_date`` into an
    equi-join on ``date``; the result has one row per calendar day covered.
    """
    days = F.sequence("start_date", F.date_sub("end_date", 1))
    return intervals.select("start_date", "end_date", F.explode(days).alias("date"))

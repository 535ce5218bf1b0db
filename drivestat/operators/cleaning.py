"""Cleaning: raw rows to the cleaned bag of ``(date, model, failure)``.

Order matters. Rows are de-duplicated over exactly ``(date, serial_number,
model, failure)`` and only then is ``serial_number`` dropped: equal cleaned rows
stand for different drives and must all stay. Because ``date`` is part of the
key, cleaning month by month gives the same rows as cleaning everything at
once, which lets stored months be rebuilt independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivestat.functions.dates import month_start

CLEANING_COLUMNS = ("date", "serial_number", "model", "failure")

# A date written as text somewhere holds four digits, '-', two digits, '-',
# two digits; unanchored and without a calendar check.
DATE_TEXT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

#: Rows that a cleaning task gets, about.
TASK_ROWS = 500_000


def column_projection(raw: DataFrame) -> DataFrame:
    """The four cleaning columns in order; file keys and ids are left out."""
    return raw.select(*CLEANING_COLUMNS)


def drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Rows whose four cleaning columns are all present.

    Written as a conjunction of ``isNotNull`` so the filter reaches a Parquet
    scan as pushed predicates (``dropna`` would not).
    """
    cond = None
    for name in CLEANING_COLUMNS:
        test = F.col(name).isNotNull()
        cond = test if cond is None else cond & test
    return rows.filter(cond)


def date_format_filter(rows: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose date, as text, contains a ``YYYY-MM-DD`` pattern anywhere."""
    return rows.filter(F.col(date_col).cast("string").rlike(DATE_TEXT_PATTERN))


def failure_domain_filter(rows: DataFrame) -> DataFrame:
    """Rows whose failure flag is 0 or 1."""
    return rows.filter(F.col("failure").isin(0, 1))


def deduplicate(rows: DataFrame) -> DataFrame:
    """One row per distinct ``(date, serial_number, model, failure)``.

    The exchange hashes all four columns, so no single date or model (one model
    may hold a tenth of the rows) becomes a hot partition, and partial
    aggregation removes repeats before the shuffle.
    """
    return rows.dropDuplicates(list(CLEANING_COLUMNS)).select(*CLEANING_COLUMNS)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Projected raw rows that are complete, well dated and flagged 0 or 1."""
    projected = column_projection(raw)
    complete = drop_incomplete_rows(projected)
    if not isinstance(raw.schema["date"].dataType, T.DateType):
        # A DATE value always prints as YYYY-MM-DD, so the text test can only
        # remove rows when dates arrive as text.
        complete = date_format_filter(complete)
    return failure_domain_filter(complete)


def clean(raw: DataFrame) -> DataFrame:
    """Cleaned rows ``(date, model, failure bigint)``, a bag."""
    deduped = deduplicate(valid_rows(raw))
    return deduped.select("date", "model", F.col("failure").cast("bigint").alias("failure"))


def clean_by_month_buckets(raw: DataFrame, n_months: int) -> DataFrame:
    """Cleaned rows from one shuffle that also suits a table stored by month.

    Rows are dealt by month and a hash of date and serial number, in about two
    buckets per task over all ``n_months`` months. A task holds the distinct rows dealt
    to it, so where ``raw``, a stored table, has more than ``TASK_ROWS`` rows for each
    core, the number of tasks follows from its rows. Month and hash are
    functions of the row's own key, so de-duplication reuses the partitioning,
    one busy date is spread over its month's buckets, and a write partitioned by
    month makes files in proportion to the tasks, not to tasks times months.
    """
    needed = -(-raw.count() // TASK_ROWS)
    many = needed > raw.sparkSession.sparkContext.defaultParallelism
    tasks = needed if many else int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = -(-2 * tasks // max(n_months, 1))
    dealt = valid_rows(raw).withColumns(
        {
            "_month": month_start("date"),
            "_bucket": F.pmod(F.xxhash64("date", "serial_number"), F.lit(buckets)),
        }
    )
    # Without a number, Spark joins partitions by their packed size, to one for each core
    # or to 64 MB, which can be millions of rows.
    number = [tasks] if many else []
    deduped = dealt.repartition(*number, "_month", "_bucket").dropDuplicates([*CLEANING_COLUMNS, "_month", "_bucket"])
    return deduped.select("date", "model", F.col("failure").cast("bigint").alias("failure"))

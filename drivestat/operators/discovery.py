"""Which archive members the ingest reads, and the date of each.

These operators work on a member listing ``(archive, file_path, ...)``: the
listing a ZIP or folder source produces, or a catalog table of members. They
touch only metadata, one row per member, never the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestat.functions.dates import base_name, file_date_of
from drivestat.schemas import DEFAULT_WINDOW_END, DEFAULT_WINDOW_START, JUNK_FOLDER


def archive_is_read(archive: Column | str = "archive") -> Column:
    """An archive is read when it sits directly under the source folder (no
    ``/`` in its path) and its name ends in ``.zip``, case-sensitive."""
    a = F.col(archive) if isinstance(archive, str) else archive
    return (~a.contains("/")) & a.endswith(".zip")


def is_junk(file_path: Column | str = "file_path") -> Column:
    """True when a path segment is exactly the junk folder name."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.contains(F.concat(F.lit("/"), p, F.lit("/")), F.lit(f"/{JUNK_FOLDER}/"))


def is_csv(file_path: Column | str = "file_path") -> Column:
    """True when the member name ends in ``.csv`` (case-sensitive)."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return p.endswith(".csv")


def archive_junk_filter(members: DataFrame) -> DataFrame:
    """Members outside any junk folder, from every archive."""
    return members.filter(~is_junk("file_path")).select("archive", "file_path")


def file_discovery(members: DataFrame, check_archive: bool = True) -> DataFrame:
    """CSV members the ingest reads, at any folder depth.

    Keeps members of read archives (see :func:`archive_is_read`), outside junk
    folders, whose name ends in ``.csv``. Equal base names in different folders
    or archives are all kept. Adds ``file_name``, the base name. A folder
    source has no archive rule; pass ``check_archive=False`` there.
    """
    keep = (~is_junk("file_path")) & is_csv("file_path")
    if check_archive:
        keep = archive_is_read("archive") & keep
    return members.filter(keep).select(
        "archive", "file_path", base_name("file_path").alias("file_name")
    )


def date_from_file_name(members: DataFrame) -> DataFrame:
    """The file date of each ``.csv`` member, NULL when its name is no date."""
    return members.filter(is_csv("file_path")).select(
        "archive", "file_path", file_date_of("file_path").alias("file_date")
    )


def with_file_date(members: DataFrame) -> DataFrame:
    """Adds ``file_date`` to a member listing."""
    return members.withColumn("file_date", file_date_of("file_path"))


def in_window(
    file_date: Column | str = "file_date",
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
) -> Column:
    """The file date lies from ``start`` to ``end``, both included."""
    d = F.col(file_date) if isinstance(file_date, str) else file_date
    return d.between(F.lit(start), F.lit(end))


def ingest_date_window(
    discovered: DataFrame,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
) -> DataFrame:
    """Discovered members dated inside the ingest window, with their date."""
    return (
        with_file_date(discovered)
        .filter(in_window("file_date", start, end))
        .select("archive", "file_path", "file_date")
    )


def bad_file_names(discovered: DataFrame) -> DataFrame:
    """Discovered members whose base name is not a valid date."""
    return (
        with_file_date(discovered)
        .filter(F.col("file_date").isNull())
        .select("archive", "file_path", base_name("file_path").alias("file_name"))
    )


def file_order(discovered: DataFrame) -> DataFrame:
    """Reading order of the discovered members, as a dense 1-based position.

    Orders by the first ten characters of the base name, then archive, then
    path, by code point. Members are numbered within their ten characters (a
    date, as a rule) and moved up by the number of members before them; only
    the counts, one row per date, are ordered as a whole.
    """
    keyed = discovered.select("archive", "file_path", F.substring(base_name("file_path"), 1, 10).alias("key"))
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("key").count().select(
        "key", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("key").orderBy("archive", "file_path")
    return (
        keyed.withColumn("place", F.row_number().over(within))
        .join(offsets, "key")
        .select("archive", "file_path", (F.col("offset") + F.col("place")).alias("position"))
    )


def late_files(
    windowed: DataFrame,
    arrivals: DataFrame,
    lateness_days: int = 2,
) -> DataFrame:
    """Windowed members that arrived more than ``1 + lateness_days`` days after
    midnight UTC at the start of their file date.

    ``arrivals`` holds ``(archive, file_path, arrived_at)``; ``lag_days`` is the
    whole days from that midnight to the arrival, rounded down. Session time
    zone does not matter: both instants are compared as epoch seconds.
    """
    midnight_micros = F.unix_date(F.col("file_date")).cast("long") * F.lit(86_400_000_000)
    lag_micros = F.unix_micros(F.col("arrived_at")) - midnight_micros
    limit_micros = F.lit((1 + lateness_days) * 86_400_000_000)
    first_arrival = arrivals.groupBy("archive", "file_path").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    joined = windowed.join(first_arrival, ["archive", "file_path"])
    return joined.filter(lag_micros > limit_micros).select(
        "archive",
        "file_path",
        "file_date",
        "arrived_at",
        F.floor(lag_micros / F.lit(86400 * 1_000_000)).cast("int").alias("lag_days"),
    )

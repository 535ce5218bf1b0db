"""The ingest job: member listing and CSV lines to raw rows and rejects.

The member listing is checked first (a metadata-only job): a ``.csv`` member
whose name is not a date stops the ingest before anything is written, and the
error names the files. Lines are then filtered to the read members and the date
window, and a per-file aggregate finds the bad files and the lines of unlisted
ones. That status, one small row per file, is stored, and so are the few files to
drop, so Spark knows their size when it joins the lines with them and need not
shuffle the lines; the good files' lines become raw rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.operators import discovery, validation
from drivestat.schemas import (
    DEFAULT_WINDOW_END,
    DEFAULT_WINDOW_START,
    FILE_KEY,
    MAX_TEXT_LENGTH,
    REASON_BAD_NAME,
)
from drivestat.session import work_dir


class BadFileNameError(ValueError):
    """Raised when CSV members have names that are not dates."""

    def __init__(self, names: list[str]):
        super().__init__(f"{len(names)} CSV member(s) have no date in their name: {', '.join(names)}")
        self.names = names


@dataclass
class Ingested:
    """The parts of one ingest: lazy DataFrames, ``status`` over a stored table."""

    discovered: DataFrame
    windowed: DataFrame
    read: DataFrame
    status: DataFrame
    rejects: DataFrame
    dropped: DataFrame
    accepted: DataFrame
    raw: DataFrame


def check_file_names(discovered: DataFrame) -> None:
    """Raise :class:`BadFileNameError` when a discovered member's name is not a
    date. Runs one small job over the listing; every misnamed member is named."""
    bad = discovery.bad_file_names(discovered)
    found = bad.select(F.concat_ws("!", "archive", "file_path").alias("name")).orderBy("name").collect()
    if found:
        raise BadFileNameError([r["name"] for r in found])


def ingest(
    members: DataFrame,
    lines: DataFrame,
    status_path: str,
    start: dt.date = DEFAULT_WINDOW_START,
    end: dt.date = DEFAULT_WINDOW_END,
    check_archive: bool = True,
    bad_names: str = "fail",
    max_length: int = MAX_TEXT_LENGTH,
) -> Ingested:
    """Plan the ingest of ``lines`` whose files are listed in ``members``, with
    the status of each file stored at ``status_path``.

    ``bad_names`` is ``'fail'`` (raise before any write) or ``'reject'`` (send
    such members to the rejects with reason ``bad_file_name``).
    """
    if bad_names not in ("fail", "reject"):
        raise ValueError("bad_names must be 'fail' or 'reject'")
    discovered = discovery.file_discovery(members, check_archive=check_archive)
    if bad_names == "fail":
        check_file_names(discovered)
    windowed = discovery.ingest_date_window(discovered, start, end)
    read = validation.read_lines(lines, start, end, check_archive=check_archive)
    found = validation.file_status(validation.file_problems(read, max_length), windowed)
    found.write.mode("overwrite").parquet(status_path)
    status = lines.sparkSession.read.parquet(status_path)
    rejects = validation.rejected_files(status)
    # The few dropped files are a table of their own: Spark judges a filtered table by
    # its whole size, and would shuffle every line to join it with a large one.
    dropped_path = work_dir(lines.sparkSession, "dropped-files")
    validation.dropped_files(status).write.parquet(dropped_path)
    dropped = lines.sparkSession.read.parquet(dropped_path)
    accepted = validation.reject_bad_files(read, dropped)
    raw = validation.raw_rows(accepted)
    if bad_names == "reject":
        named = discovery.bad_file_names(discovered).select(
            *FILE_KEY, F.lit(REASON_BAD_NAME).alias("reason")
        )
        rejects = rejects.unionByName(named)
    return Ingested(
        discovered=discovered,
        windowed=windowed,
        read=read,
        status=status,
        rejects=rejects,
        dropped=dropped,
        accepted=accepted,
        raw=raw,
    )

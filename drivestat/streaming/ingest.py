"""Load daily CSV members as they land, and keep the daily counts current.

Members land as files at ``<landing>/<archive path>/<member path>``. A file
stream over the landing folder (``binaryFile``, oldest modification first)
hands each micro-batch a set of whole files; a file never spans two batches,
so the per-file rules of the batch ingest (name and window, whole-file
rejection) apply to each batch unchanged. No file is dropped for lateness.

Exactly once. The stream's checkpoint records which files make up each batch
before the batch runs, and a batch that did not commit is re-run with the same
files. Every write of a batch is therefore an overwrite of partitions named by
the batch id (dynamic partition overwrite): the raw table is laid out as
``month=<first day>/batch=<id>``, the rejects as ``batch=<id>``. Spark stages
the files of each write and moves whole partitions at job commit, so readers
never see part of a batch, and a re-run replaces rather than adds.

Daily counts. De-duplication spans files, so a late file or a copy of an
earlier file changes its date's count rather than adding to it. After the raw
write, each batch recomputes the counts of the dates it touched from the
stored raw rows of those dates (partition pruning on ``month``, pushed filter
on ``date``). The work per batch grows with the touched dates, not with the table.
The new counts of the dates whose counts a batch changed go to an update log keyed by
batch; the daily counts are the last ones logged for each date.

Backlogs. Files of several batches can be loaded in one pass (``process_batches``); each
row, reject and logged count still belongs to its own batch.

Every batch adds a small file to each month it touches; ``compact`` merges them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drivestat.operators import cleaning, discovery, validation
from drivestat.plans import storage
from drivestat.plans.ingest import ingest
from drivestat.schemas import (
    DAILY_SCHEMA,
    DEFAULT_WINDOW_END,
    DEFAULT_WINDOW_START,
    FILE_KEY,
    REJECTS_SCHEMA,
)
from drivestat.sources import csv_files, stores
from drivestat.streaming import compaction

# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

BATCH_COLUMN = "batch"

#: Spark's setting for the most tasks that list files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

#: Spark's setting for the bytes that opening a file counts for when files are dealt to tasks.
OPEN_COST = "spark.sql.files.openCostInBytes"

#: Levels below the landing folder at which files are looked for.
FOLDER_LEVELS = 12


@dataclass(frozen=True)
class StreamPaths:
    """Where the arrival-driven ingest keeps its tables and progress."""

    raw: str
    merged: str
    rejects: str
    updates: str
    status: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            merged=f"{root}/raw_merged",
            rejects=f"{root}/rejects",
            updates=f"{root}/daily_updates",
            status=f"{root}/file_status",
            checkpoint=f"{root}/_progress",
        )


def _overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class ArrivalIngest:
    """The arrival-driven ingest of one landing folder into ``paths``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        paths: StreamPaths,
        start: dt.date = DEFAULT_WINDOW_START,
        end: dt.date = DEFAULT_WINDOW_END,
        files_per_batch: int = 1000,
        daily: bool = True,
    ):
        self.spark = spark
        self.landing = landing
        self.paths = paths
        self.start = start
        self.end = end
        self.files_per_batch = files_per_batch
        self.daily = daily
        self.goes_on = False
        self.root_uri = stores.qualified(spark, landing)

    def check_depth(self) -> int:
        """Raise ValueError if a file lies so deep that the stream does not find it.

        Returns the deepest level with a name that starts with ``_`` or ``.``, junk
        folders aside; 1 if there is none.
        """
        files = stores.list_files(self.spark, self.landing)
        deep = files.filter(F.size(F.split("relative_path", "/")) > FOLDER_LEVELS).first()
        if deep:
            raise ValueError(f"{deep['path']} lies more than {FOLDER_LEVELS} levels below {self.landing}")
        above = F.regexp_extract("relative_path", r"^((?:.*/)?)[_.]", 1)
        return files.filter(~discovery.is_junk("relative_path")).agg(F.max(F.size(F.split(above, "/")))).first()[0] or 1

    # One micro-batch ---------------------------------------------------------

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        """Ingest the files of one batch, then refresh the touched dates.

        In a stream that goes on, a file that has landed too deep since the last batch
        stops it; the files of any other were all there when it started.
        """
        if self.goes_on:
            self.check_depth()
        self.process_batches(files.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), batch_id)

    def process_batches(self, files: DataFrame, run: int) -> None:
        """Ingest the files of one or several batches that follow each other.

        Each file names its batch in the column ``batch``. The tables and the update log
        end as if the batches had been run one by one in the order of their numbers, but
        a backlog of many small batches takes no longer than one. ``run`` numbers the
        stored file status.
        """
        listed = files.select(
            csv_files.relative_path(self.root_uri).alias("relative_path"), "content", BATCH_COLUMN
        )
        members = csv_files.members_from_listing(listed, csv_files.ARCHIVE_MEMBER_PATTERN)
        wanted = csv_files.csv_member_paths(members, check_archive=True)
        # The status and the raw write both read the lines; files are read and parsed once,
        # and the dates in their names are found once.
        parsed = discovery.with_file_date(csv_files.lines_from_contents(wanted, BATCH_COLUMN)).persist()
        names, lines = csv_files.names_and_lines(parsed)
        # One small row for each file; left in as many parts as the lines, each read takes as many tasks.
        names = names.select(*FILE_KEY, BATCH_COLUMN).coalesce(self.spark.sparkContext.defaultParallelism).persist()
        try:
            self._ingest_batches(names, lines, run)
        finally:
            names.unpersist()
            parsed.unpersist()

    def _ingest_batches(self, members: DataFrame, lines: DataFrame, run: int) -> None:
        parts = ingest(
            members,
            lines,
            f"{self.paths.status}/{BATCH_COLUMN}={run}",
            self.start,
            self.end,
            check_archive=True,
            bad_names="reject",
        )
        raw = storage.dealt_by_month(validation.raw_rows(parts.accepted, BATCH_COLUMN))
        _overwrite_partitions(raw, self.paths.raw, storage.PARTITION_COLUMN, BATCH_COLUMN)
        rejects = parts.rejects.select(*REJECTS_SCHEMA.fieldNames()).join(members, list(FILE_KEY))
        _overwrite_partitions(rejects, self.paths.rejects, BATCH_COLUMN)
        if self.daily:
            loaded = discovery.with_file_date(validation.loaded_counts(parts.status)).join(members, list(FILE_KEY))
            self._refresh_daily(loaded.select(F.col("file_date").alias("date"), BATCH_COLUMN).distinct())

    def _refresh_daily(self, touched: DataFrame) -> None:
        # Dates that batches touch are bounded by their number of files.
        found = touched.collect()
        dates, batches = sorted({r["date"] for r in found}), sorted({r[BATCH_COLUMN] for r in found})
        if not found:
            return
        months = sorted({d.replace(day=1) for d in dates})
        stored = compaction.read_rows(self.spark, self.paths.raw, self.paths.merged)
        stored = stored.filter(F.col(storage.PARTITION_COLUMN).isin(months) & F.col("date").isin(dates))
        # A cleaned row counts from the first batch that holds it.
        rows = cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(stored))
        first = rows.groupBy(*cleaning.CLEANING_COLUMNS).agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
        added = first.groupBy("date", BATCH_COLUMN).agg(F.count("*").alias("drives"), F.sum("failure").alias("failures"))
        nothing = self.spark.createDataFrame(found, touched.schema).select("*", F.lit(0).alias("drives"), F.lit(0).alias("failures"))
        in_order = Window.partitionBy("date").orderBy(BATCH_COLUMN)
        counts = added.union(nothing).groupBy("date", BATCH_COLUMN).agg(F.sum("drives").alias("drives"), F.sum("failures").alias("failures"))
        counts = counts.select(
            "date", BATCH_COLUMN, F.sum("drives").over(in_order).alias("drive_count"),
            F.sum("failures").over(in_order).alias("drive_failures"),
        ).filter(F.col(BATCH_COLUMN).isin(batches) & (F.col("drive_count") > 0))
        # Compared with the log of earlier batches, which stays the same if these are run again.
        known = read_updates(self.spark, self.paths).filter(F.col("date").isin(dates) & (F.col(BATCH_COLUMN) < batches[0]))
        known = _latest(known).withColumn(BATCH_COLUMN, F.lit(-1).cast("long"))
        both = F.struct("drive_count", "drive_failures")
        compared = counts.unionByName(known).withColumn("before", F.lag(both).over(in_order))
        updates = compared.filter((F.col(BATCH_COLUMN) >= 0) & ~both.eqNullSafe(F.col("before")))
        _overwrite_partitions(updates.select(BATCH_COLUMN, *DAILY_SCHEMA.fieldNames()), self.paths.updates, BATCH_COLUMN)

    # The stream --------------------------------------------------------------

    def arrivals(self, hidden_levels: int = FOLDER_LEVELS) -> DataFrame:
        """The landing folder as a stream of whole files, oldest first.

        Spark skips folders whose names start with ``_`` or ``.`` when it looks
        below a given folder, but not when a pattern names them, so the pattern
        names those down to ``hidden_levels``. It names nothing else below the first
        level: each pattern is a walk through the folders, and each path that it
        finds is listed on its own.
        """
        levels = ",".join(["*", *("*/" * n + "[_.]*" for n in range(1, hidden_levels))])
        return (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", self.files_per_batch)
            # Files may land long after their date; age never hides a file.
            .option("maxFileAge", "36500d")
            .load(f"{self.root_uri}{{{levels}}}")
        )

    def start_stream(
        self,
        available_now: bool = True,
        process: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once every file
        present has been loaded. ``process`` replaces the batch function.

        Raises ValueError if a file already lies so deep that the stream misses it.
        """
        hidden_levels = self.check_depth()
        self.goes_on = not available_now
        # Spark lists each file of a batch again, by default in a task of its own.
        self.spark.conf.set(LISTING_TASKS, 4 * self.spark.sparkContext.defaultParallelism)
        # By default a task gets at most 32 files, and small ones take less time than the task.
        self.spark.conf.set(OPEN_COST, 1 << 20)
        writer = (
            self.arrivals(hidden_levels if available_now else FOLDER_LEVELS)
            .writeStream.foreachBatch(process or self.process_batch)
            .option("checkpointLocation", self.paths.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_available(self) -> None:
        """Load every file present now, then stop."""
        self.start_stream().awaitTermination()

    def compact(self, target_bytes: int = 128 << 20) -> DataFrame:
        """Merge the small files of the raw table; see
        :func:`drivestat.streaming.compaction.merge_small_files`."""
        return compaction.merge_small_files(self.spark, self.paths.raw, self.paths.merged, target_bytes)


def read_stream_raw(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The raw table written by the stream, without its partition columns."""
    return compaction.read_rows(spark, paths.raw, paths.merged).drop(storage.PARTITION_COLUMN, BATCH_COLUMN)


def _latest(updates: DataFrame) -> DataFrame:
    """The last counts logged for each date: ``date, drive_count, drive_failures``."""
    last = [F.max_by(name, BATCH_COLUMN).alias(name) for name in ("drive_count", "drive_failures")]
    return updates.groupBy("date").agg(*last)


def read_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The daily counts kept by the stream: ``date, drive_count, drive_failures``."""
    return _latest(read_updates(spark, paths))


def read_updates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The dates whose counts each batch changed, with the new counts:
    ``batch, date, drive_count, drive_failures``."""
    schema = T.StructType([T.StructField(BATCH_COLUMN, T.LongType()), *DAILY_SCHEMA])
    if not stores.exists(spark, paths.updates):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.updates).select(*schema.fieldNames())


def read_stream_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The files the stream rejected, each once: ``archive, file_path, reason``."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(paths.rejects).select(*REJECTS_SCHEMA.fieldNames())

"""Several batches loaded in one pass end as if they had been run one by one; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from drivestat.streaming import ingest as arrival

HEADER = "date,serial_number,model,capacity_bytes,failure\n"
# Batch, file and lines: the second batch copies a file, adds a drive to an old date and
# holds a bad file; the third has nothing new.
FILES = [
    (1, "2020-01-01", "x,s1,M,1,0\nx,s2,M,1,1\n"), (1, "2020-02-01", "x,s1,M,1,0\n"),
    (2, "copy/2020-01-01", "x,s1,M,1,0\nx,s3,M,1,0\n"), (2, "2020-02-02", "x,s1,M,1,bad\n"),
    (3, "again/2020-02-01", "x,s1,M,1,0\n"),
]


def _loaded(spark, tmp_path, one_pass: bool) -> arrival.ArrivalIngest:
    for _, name, lines in FILES:
        path = tmp_path / "landing" / "a.zip" / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(HEADER + lines)
    job = arrival.ArrivalIngest(spark, str(tmp_path / "landing"), arrival.StreamPaths.under(str(tmp_path / "out")))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(job.root_uri)
    batch_of = F.create_map(*[F.lit(v) for batch, name, _ in FILES for v in (f"{job.root_uri}a.zip/{name}.csv", batch)])
    files = files.withColumn("batch", batch_of[F.col("path")].cast("long"))
    if one_pass:
        job.process_batches(files, 0)
    else:
        for batch in (1, 2, 3):
            job.process_batch(files.filter(F.col("batch") == batch).drop("batch"), batch)
    return job


def test_a_backlog_leaves_the_tables_of_single_batches(spark, tmp_path):
    jobs = [_loaded(spark, tmp_path / str(one_pass), one_pass) for one_pass in (True, False)]
    for table in ("raw", "rejects"):
        at_once, singly = (sorted(map(str, spark.read.parquet(getattr(job.paths, table)).collect())) for job in jobs)
        assert at_once == singly and at_once
    at_once, singly = (sorted(p.parent for p in (tmp_path / n / "out" / "raw").glob("**/*.parquet")) for n in ("True", "False"))
    assert len(at_once) == len(singly) == 4


def test_a_backlog_logs_the_daily_counts_that_each_batch_changed(spark, tmp_path):
    for one_pass in (True, False):
        log = arrival.read_updates(spark, _loaded(spark, tmp_path / str(one_pass), one_pass).paths).collect()
        assert sorted((r.batch, str(r.date), r.drive_count, r.drive_failures) for r in log) == [
            (1, "2020-01-01", 2, 1), (1, "2020-02-01", 1, 0), (2, "2020-01-01", 3, 1),
        ]

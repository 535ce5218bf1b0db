"""A cleaning task gets a bounded number of rows; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from drivestat.operators import cleaning


def test_more_rows_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10, raising=False)
    drives = spark.range(500).select(
        F.lit("2020-01-05").cast("date").alias("date"), F.col("id").cast("string").alias("serial_number"),
        F.lit("M").alias("model"), F.lit(0).alias("failure"),
    )
    cleaned = cleaning.clean_by_month_buckets(drives.union(drives), 1)
    assert cleaned.rdd.getNumPartitions() == 100
    assert cleaned.count() == 500


def test_tasks_follow_the_rows_below_the_number_of_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 100)
    tasks = spark.sparkContext.defaultParallelism + 3
    drives = spark.range(100 * tasks).select(
        F.expr("date_add(DATE'2020-01-05', CAST(id % 20 AS INT))").alias("date"), F.col("id").cast("string").alias("serial_number"),
        F.lit("M").alias("model"), F.lit(0).alias("failure"),
    )
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 10 * tasks)
    try:
        cleaned = cleaning.clean_by_month_buckets(drives, 1)
        assert cleaned.rdd.getNumPartitions() == tasks
        assert cleaned.count() == 100 * tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)

"""A stream's small files share few tasks; all lines are made up."""

from __future__ import annotations

import os

from drivestat.streaming.ingest import ArrivalIngest, StreamPaths


def test_small_files_of_a_batch_share_tasks(spark, scratch):
    folder = f"{scratch}/landing/a.zip/a"
    os.makedirs(folder)
    for i in range(200):
        with open(f"{folder}/{i}.csv", "w") as file:
            file.write("date,serial_number,model,capacity_bytes,failure\n2020-01-05,A,M,1,0\n")
    found = []
    job = ArrivalIngest(spark, f"{scratch}/landing", StreamPaths.under(f"{scratch}/tables"))
    job.start_stream(process=lambda files, run: found.append((files.count(), files.rdd.getNumPartitions()))).awaitTermination()
    ((n_files, n_tasks),) = found
    assert n_files == 200 and n_tasks <= spark.sparkContext.defaultParallelism + 1

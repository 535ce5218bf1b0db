"""Small files of the stream's raw table merged between batches; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from drivestat.streaming import ingest as arrival

HEADER = "date,serial_number,model,capacity_bytes,failure\n"
D = dt.date


@pytest.fixture()
def job(spark, tmp_path):
    return arrival.ArrivalIngest(spark, str(tmp_path / "landing"), arrival.StreamPaths.under(str(tmp_path / "out")))


def _land(job, tmp_path, name: str, *serials: str) -> None:
    folder = tmp_path / "landing" / "a.zip"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(HEADER + "".join(f"x,{s},ST1,1,0\n" for s in serials))
    job.run_available()


def _serials(spark, job) -> list[str]:
    return sorted(r.serial_number for r in arrival.read_stream_raw(spark, job.paths).collect())


def test_a_month_keeps_the_files_that_its_size_needs(spark, tmp_path, job):
    for day in range(1, 5):
        _land(job, tmp_path, f"2020-01-0{day}.csv", *[f"s{day}{n}" for n in range(20)])
    assert [tuple(r) for r in job.compact(target_bytes=1).collect()] == [(D(2020, 1, 1), 80, 4, 4)]
    (merged,) = job.compact(target_bytes=4000).collect()
    assert merged.row_count == 80 and merged.files_after < 4
    assert len(_serials(spark, job)) == 80


def test_only_changed_counts_are_logged(spark, tmp_path, job):
    _land(job, tmp_path, "2020-01-01.csv", "s1")
    folder = tmp_path / "landing" / "copy.zip"
    folder.mkdir()
    (folder / "2020-01-01.csv").write_text(HEADER + "x,s1,ST1,1,0\n")  # nothing new
    _land(job, tmp_path, "2020-01-02.csv", "s1", "s2")
    rows = arrival.read_updates(spark, job.paths).orderBy("batch").collect()
    assert [tuple(r) for r in rows] == [(0, D(2020, 1, 1), 1, 0), (1, D(2020, 1, 2), 2, 0)]

"""Archives, landing folders and database tables with known contents; all files
and rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from drivestat.operators import reports
from drivestat.plans import file_jobs, ingest, pipeline, storage
from drivestat.schemas import RAW_SCHEMA
from drivestat.streaming import ingest as arrival

HEADER = "date,serial_number,model,capacity_bytes,failure\n"
D = dt.date


def _archive(folder, members: dict[str, str]) -> str:
    with zipfile.ZipFile(folder / "data_Q1_2020_s001.zip", "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, lines)
    return str(folder)


def _raw(spark, *rows):
    return spark.createDataFrame([("data_Q1_2020_s1.zip", "f", *row) for row in rows], RAW_SCHEMA)


def test_names_with_spaces_and_pattern_characters_are_read(spark, tmp_path):
    folder = tmp_path / "in [1] {a,b}*?"
    folder.mkdir()
    for n, name in enumerate(("a b.zip", "c[0-9].zip", "d{x}*?.zip", "ü#%20.zip"), 1):
        with zipfile.ZipFile(folder / name, "w") as zf:
            zf.writestr(f"x [y]/2020-01-0{n}.csv", HEADER + f"x,s{n},M,1,0\n")
    (folder / "not.zip").mkdir()
    paths = pipeline.TablePaths.under(str(tmp_path / "archives"))
    raw = file_jobs.ingest_archives(spark, str(folder), paths)
    assert sorted(r.serial_number for r in raw.collect()) == ["s1", "s2", "s3", "s4"]
    tree = tmp_path / "tree"
    for n, name in enumerate(("a b", "_c[0]{d}*?", "e#%20"), 1):
        (tree / name / "deep er").mkdir(parents=True)
        (tree / name / "deep er" / f"2020-01-0{n}.csv").write_text(HEADER + f"x,s{n},M,1,0\n")
    raw = file_jobs.ingest_folder(spark, str(tree), pipeline.TablePaths.under(str(tmp_path / "folders")))
    assert sorted(r.serial_number for r in raw.collect()) == ["s1", "s2", "s3"]


def test_misnamed_files_stop_the_run_or_go_to_the_rejects(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source = _archive(tmp_path / "in", {"2020-01-01.csv": HEADER + "x,s1,ST1,1,1\n", "draft.csv": HEADER + "x,s2,ST1,1,1\n"})
    paths = pipeline.TablePaths.under(str(tmp_path / "out"))
    with pytest.raises(ingest.BadFileNameError, match="draft.csv"):
        file_jobs.ingest_archives(spark, source, paths)
    assert not (tmp_path / "out").exists()
    result = file_jobs.analyze_archives(spark, source, paths, bad_names="reject")
    assert [tuple(r) for r in result.reports["daily"].collect()] == [(D(2020, 1, 1), 1, 1)]
    assert [tuple(r) for r in result.reports["yearly"].collect()] == [(2020, "Seagate", 1)]
    assert [r.reason for r in storage.read_rejects(spark, paths.rejects).collect()] == ["bad_file_name"]


def test_the_stream_reads_folders_with_hidden_names(spark, tmp_path):
    landing = tmp_path / "landing"
    for day, folder in enumerate(("plain", "_under", ".dot/deeper"), 1):
        (landing / "a.zip" / folder).mkdir(parents=True)
        (landing / "a.zip" / folder / f"2020-01-0{day}.csv").write_text(HEADER + f"x,s{day},M,1,0\n")
    job = arrival.ArrivalIngest(spark, str(landing), arrival.StreamPaths.under(str(tmp_path / "out")))
    job.run_available()
    assert sorted(r.serial_number for r in arrival.read_stream_raw(spark, job.paths).collect()) == ["s1", "s2", "s3"]
    assert arrival.read_daily(spark, job.paths).count() == 3
    deep = landing.joinpath("a.zip", *["d"] * arrival.FOLDER_LEVELS)
    deep.mkdir(parents=True)
    (deep / "2020-01-09.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="levels below"):
        job.run_available()


def test_a_stream_without_files_in_the_window_gives_empty_counts(spark, tmp_path):
    (tmp_path / "landing" / "a.zip").mkdir(parents=True)
    (tmp_path / "landing" / "a.zip" / "1999-01-01.csv").write_text(HEADER + "x,s1,M,1,0\n")
    job = arrival.ArrivalIngest(spark, str(tmp_path / "landing"), arrival.StreamPaths.under(str(tmp_path / "out")))
    job.run_available()
    assert arrival.read_daily(spark, job.paths).count() == 0


def test_a_range_reads_its_months_only(spark, tmp_path):
    path = str(tmp_path / "raw")
    storage.replace_raw(_raw(spark, *[(D(2020, m, 5), "s", "M", 0) for m in (1, 2, 3)]), path)
    rows = storage.read_raw_range(spark, path, D(2020, 2, 1), D(2020, 3, 5))
    assert [r.date for r in rows.collect()] == [D(2020, 2, 5)]
    assert storage.read_raw_range(spark, path, D(2020, 2, 5), D(2020, 2, 5)).isEmpty()
    assert storage.read_raw_range(spark, path, D(2020, 3, 1), D(2020, 1, 1)).isEmpty()


def test_a_drive_fails_once_in_the_yearly_rates(spark):
    days = [(D(2020, 1, 1), 0), (D(2020, 1, 2), 1), (D(2020, 1, 3), 1), (D(2021, 1, 1), 1)]
    valid = _raw(spark, *[(day, "s", "ST1", flag) for day, flag in days]).drop("archive", "file_path")
    got = reports.annual_failure_rates(valid).orderBy("year").collect()
    assert [tuple(r) for r in got] == [
        (2020, "ST1", "Seagate", 3, 1, 36500 / 3),
        (2021, "ST1", "Seagate", 1, 0, 0.0),
    ]


def test_later_copies_do_not_change_the_update_log(spark):
    raw = _raw(spark, (D(2020, 1, 1), "s1", "M", 0)).unionByName(
        _raw(spark, (D(2020, 1, 1), "s1", "M", 0), (D(2020, 1, 1), "s2", "M", 1)).withColumn("file_path", F.lit("late"))
    ).unionByName(_raw(spark, (D(2020, 1, 1), "s2", "M", 1)).withColumn("file_path", F.lit("copy")))
    arrivals = spark.sql(
        "select 'data_Q1_2020_s1.zip' archive, * from values ('f', timestamp'2020-01-03 00:00:00Z'),"
        " ('late', timestamp'2020-05-01 00:00:00Z'), ('copy', timestamp'2020-08-01 00:00:00Z') t(file_path, arrived_at)"
    )
    got = reports.daily_updates(raw, arrivals).orderBy("batch_start").collect()
    assert [tuple(r) for r in got] == [(D(2020, 1, 1), D(2020, 1, 1), 1, 0), (D(2020, 4, 1), D(2020, 1, 1), 2, 1)]

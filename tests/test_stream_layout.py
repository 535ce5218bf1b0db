"""How many files and folders the stream lists and writes; all rows are made up."""

from __future__ import annotations

from drivestat.streaming import ingest as arrival

HEADER = "date,serial_number,model,capacity_bytes,failure\n"


def _job(spark, tmp_path, *folders: str) -> arrival.ArrivalIngest:
    for folder in folders:
        (tmp_path / "landing" / "a.zip" / folder).mkdir(parents=True)
        for day in range(1, 29):
            (tmp_path / "landing" / "a.zip" / folder / f"2020-01-{day:02}.csv").write_text(HEADER + f"x,s{day},M,1,0\n")
    return arrival.ArrivalIngest(spark, str(tmp_path / "landing"), arrival.StreamPaths.under(str(tmp_path / "out")))


def test_daily_counts_do_not_take_a_file_for_each_date(spark, tmp_path):
    job = _job(spark, tmp_path, "plain")
    job.run_available()
    assert arrival.read_daily(spark, job.paths).count() == 28
    assert len(list((tmp_path / "out").glob("daily*/**/*.parquet"))) < 10


def test_only_levels_with_hidden_names_are_searched_for_them(spark, tmp_path):
    assert _job(spark, tmp_path / "1", "plain", "__MACOSX/.junk").check_depth() == 1
    assert _job(spark, tmp_path / "2", "plain", "some/_under").check_depth() == 3

"""How often the stream reads the files of a batch; all rows are made up."""

from __future__ import annotations

from drivestat.plans.ingest import ingest
from drivestat.streaming import ingest as arrival

HEADER = "date,serial_number,model,capacity_bytes,failure\n"
FILES = {
    "2020-01-01.csv": HEADER + "x,s1,M,1,0\nx,s1,M,1,0\nx,,,1,\n", "2020-01-02.csv": HEADER + "x,s1,M,1,bad\n",
    "2020-01-03.csv": HEADER, "2020-01-04.csv": "", "undated.csv": HEADER, "empty.csv": "", "notes.txt": "x,s1\n",
}


def test_each_file_of_a_batch_is_read_once(spark, tmp_path):
    """Files without lines count too: they are rejected if their names are no dates."""
    job = arrival.ArrivalIngest(spark, str(tmp_path), arrival.StreamPaths.under(str(tmp_path / "out")))
    root, read = job.root_uri, spark.sparkContext.accumulator(0)

    def arrived(name: str) -> tuple:
        read.add(1)
        return f"{root}a.zip/{name}", FILES[name].encode()

    files = spark.createDataFrame(spark.sparkContext.parallelize(list(FILES), 3).map(arrived), "path string, content binary")
    job.process_batch(files, 0)
    assert read.value == len(FILES)
    raw = arrival.read_stream_raw(spark, job.paths).select("file_path", "serial_number", "failure").collect()
    assert sorted(map(tuple, raw), key=str) == [
        ("2020-01-01.csv", "s1", 0), ("2020-01-01.csv", "s1", 0), ("2020-01-01.csv", None, None),
    ]
    assert sorted((r.file_path, r.reason) for r in arrival.read_stream_rejects(spark, job.paths).collect()) == [
        ("2020-01-02.csv", "bad_failure"), ("empty.csv", "bad_file_name"), ("undated.csv", "bad_file_name"),
    ]


def test_the_dates_in_file_names_are_found_once(spark, tmp_path, monkeypatch):
    """Not again by each reader of the stored lines."""
    above_the_store = []

    def planned(*args, **kwargs):
        parts = ingest(*args, **kwargs)
        plan = parts.accepted._jdf.queryExecution().optimizedPlan().toString()
        above_the_store.append(plan.partition("InMemoryRelation")[0])
        return parts

    monkeypatch.setattr(arrival, "ingest", planned)
    job = arrival.ArrivalIngest(spark, str(tmp_path), arrival.StreamPaths.under(str(tmp_path / "out")))
    files = [(f"{job.root_uri}a.zip/{name}", text.encode()) for name, text in FILES.items()]
    job.process_batch(spark.createDataFrame(files, "path string, content binary"), 0)
    (plan,) = above_the_store
    assert "file_date" in plan and "RLIKE" not in plan.upper()

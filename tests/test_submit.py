"""The jobs start from command-line arguments; the dump file is made up for the test."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import AnalysisException

from quotelink import submit
from quotelink.functions import epoch_seconds, url_host
from quotelink.functions.times import time_parses
from quotelink.package import package


def test_jobs_from_arguments(spark, tmp_path):
    dump, hosts = tmp_path / "dump.txt", tmp_path / "hosts.txt"
    dump.write_text(
        "P\thttp://a.example/1\nT\t2008-09-01 00:00:00\nQ\tsome words\nL\thttp://b.example/2\n\n"
        "P\thttp://b.example/2\nT\t2008-09-02 00:00:00\nL\thttp://a.example/1\n\n"
    )
    hosts.write_text("a.example\nb.example\n")
    run = lambda job, *more: submit.main([job, "--input", str(dump), "--output", str(tmp_path / job), *more]).result.collect()
    assert {tuple(r) for r in run("degree", "--time-zone", "America/New_York")} == {("a.example", 2), ("b.example", 2)}
    zone = ("--hosts", str(hosts), "--time-zone", "America/New_York")
    # Midnight in New York is four hours later in UTC.
    assert [tuple(r) for r in run("edges", *zone)] == [("a.example", "b.example", 1220241600)]
    assert [(r.ts, r.content) for r in run("quotes", *zone)] == [(1220241600, "some words")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("degree")


def test_packed_library_starts_alone(tmp_path):
    packed = package(str(tmp_path / "quotelink.zip"))
    started = subprocess.run([sys.executable, "-m", "quotelink.submit", "edges", "--help"], cwd=tmp_path, env={**os.environ, "PYTHONPATH": packed}, capture_output=True, text=True)
    assert started.returncode == 0 and "--time-zone" in started.stdout


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin", "Australia/Lord_Howe", "UTC"])
def test_skipped_and_repeated_clock_times(spark, zone):
    days = ["2008-10-05", "2008-10-26", "2008-11-02", "2009-03-08", "2009-03-29", "2009-04-05", "2009-01-01", "1970-01-01"]
    times = [f"{day} {hour:02d}:{minute}:00" for day in days for hour in range(5) for minute in ("00", "15", "45")]
    zoned = {t: datetime.fromisoformat(t).replace(tzinfo=ZoneInfo(zone)) for t in times}
    # A time is skipped if no moment has it on the clock.
    shown = {t: datetime.fromtimestamp(z.timestamp(), ZoneInfo(zone)).replace(tzinfo=None) == z.replace(tzinfo=None) for t, z in zoned.items()}
    frame = spark.createDataFrame([(t,) for t in times], "t string")
    found = {r[0]: (r[1], r[2]) for r in frame.select("t", epoch_seconds("t", zone), time_parses("t", zone)).collect()}
    assert found == {t: (int(z.timestamp()) if shown[t] and z.timestamp() >= 0 else None, shown[t]) for t, z in zoned.items()}
    assert all(shown.values()) == (zone == "UTC")


def test_trimming_ends_at_the_very_end(spark):
    texts = ["http://a.example/ \u2028", " http://a.example/\t ", "2008-09-01 00:00:00\u0085"]
    row = spark.createDataFrame([texts], "a string, b string, c string").select(url_host("a"), url_host("b"), epoch_seconds("c")).first()
    assert tuple(row) == (None, "a.example", None)

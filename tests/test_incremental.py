"""Restarts and repeats of the incremental jobs leave the same tables."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from cropwater import jobs
from cropwater.inputs import Inputs
from cropwater.sources.store import VersionedTable, merge_latest, read_store


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upserts_resume_and_take_late_rows(spark, small, tmp_path, monkeypatch):
    """The job stops after some batches, starts again, and later finds more rows of a merged batch."""
    raw = Inputs(spark, small).tables.season_rasters
    folder, years = str(tmp_path / "extract"), []
    for name in ("grids", "images"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    late = (F.col("x") + F.col("y")) % 5 == 0
    raw.where(~late).write.parquet(f"{folder}/season_rasters.parquet")
    commit = VersionedTable.commit

    def stops_in_the_fourth(self, rows, batch, delivered, parts):
        years.append(batch)
        if len(years) == 4:
            raise InterruptedError
        commit(self, rows, batch, delivered, parts)

    monkeypatch.setattr(VersionedTable, "commit", stops_in_the_fourth)
    with pytest.raises(InterruptedError):
        jobs.upsert_season_rasters(spark, folder)
    jobs.upsert_season_rasters(spark, folder)
    assert len(set(years)) == len(years) - 1 and years[3] == years[4], "merged years aren't merged again"
    raw.where(late).write.mode("append").parquet(f"{folder}/season_rasters.parquet")
    expected = _rows(Inputs(spark, small).season_clean)
    assert _rows(jobs.upsert_season_rasters(spark, folder)) == expected
    merges = len(years)
    assert _rows(jobs.upsert_season_rasters(spark, folder)) == expected and len(years) == merges


def test_registered_jobs_keep_their_state_and_take_new_rows(spark, small, tmp_path):
    """The refreshed cube and the season stream run, get more files, and run again."""
    folder = str(tmp_path / "extract")
    tables = Inputs(spark, small).tables
    for name in ("grids", "images", "phenology"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    # Some late files hold rows with old load times, too.
    early = (F.col("loaded_at") < "2017-01-01") & ((F.col("x") + F.col("y")) % 7 > 0)
    for name in ("season_rasters", "daily_rasters"):
        getattr(tables, name).where(early).write.parquet(f"{folder}/{name}.parquet")
    assert _rows(jobs.refresh_seasonal_cube(spark, folder)) == _rows(jobs.seasonal_cube(spark, folder))
    for name in ("season_rasters", "daily_rasters"):
        getattr(tables, name).where(~early).write.mode("append").parquet(f"{folder}/{name}.parquet")
    expected = _rows(jobs.seasonal_cube(spark, folder))
    assert _rows(jobs.refresh_seasonal_cube(spark, folder)) == expected
    assert _rows(jobs.refresh_seasonal_cube(spark, folder)) == expected


def test_a_merge_that_stops_loses_no_row(spark, tmp_path, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "k int, year int, v string, loaded_at int")
    path, schema = str(tmp_path / "store"), rows((0, 0, "", 0)).schema
    read = lambda: _rows(read_store(spark, path, schema, "year"))
    merge_latest(spark, path, rows((1, 2010, "a", 1), (2, 2011, "b", 1)), ["k"], "year")
    before = read()
    batch = rows((1, 2010, "c", 2))

    def stops(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(type(spark), "createDataFrame", stops)
    with pytest.raises(InterruptedError):
        merge_latest(spark, path, batch, ["k"], "year")
    monkeypatch.undo()
    assert read() == before == [(1, 2010, "a", 1), (2, 2011, "b", 1)]
    merge_latest(spark, path, batch, ["k"], "year")
    assert read() == [(1, 2010, "c", 2), (2, 2011, "b", 1)]

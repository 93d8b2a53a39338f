"""Plans keep the cells of a large grid apart."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from cropwater import jobs
from cropwater.inputs import Inputs
from cropwater.sources.store import latest_by_key

CELL_TABLES = ("season_rasters", "daily_rasters", "phenology")


def depth(line: str) -> int:
    return len(re.match(r"[\s:+|*()0-9-]*", line)[0])


def below(lines: list[str], n: int) -> list[str]:
    """The part of a plan under its line ``n``."""
    return list(takewhile(lambda other: depth(other) > depth(lines[n]), lines[n + 1:]))


def exchanges_by_grid(plan: str) -> list[str]:
    """Exchanges by ``grid_id`` alone with a table of cells below them."""
    lines = plan.split("\n")
    return [line for n, line in enumerate(lines) if re.search(r"hashpartitioning\((?:l1_)?grid_id#\d+, \d+\)", line)
            and any(re.search(f"FileScan.*{table}", other) for other in below(lines, n) for table in CELL_TABLES)]


@pytest.mark.parametrize("job", [jobs.season_totals, jobs.seasonal_cube, jobs.yearly_cube, jobs.pixel_trend, jobs.derive_et])
def test_cells_are_not_shuffled_by_grid(spark, small, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "FileScan" in plan and "_band" in plan
    assert exchanges_by_grid(plan) == []


@pytest.fixture
def without_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxMetadataStringLength": "10000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unaggregated_exchanges(plan: str, keys: set[str]) -> list[str]:
    """Exchanges by some of ``keys`` alone that move rows as they were read, not results of an aggregate."""
    lines, found = plan.split("\n"), []
    for n, line in enumerate(lines):
        by = re.search(r"Exchange hashpartitioning\((.*), \d+\)", line)
        if by and set(re.findall(r"(\w+)#\d+", by[1])) <= keys:
            aggregate = None
            for other in below(lines, n):
                if aggregate is not None and depth(other) > aggregate:
                    continue
                aggregate = depth(other) if "Aggregate" in other else None
                if "FileScan" in other:
                    found.append(line)
    return found


@pytest.mark.parametrize("job", [jobs.zonal_series, jobs.zonal_series_yearly, jobs.trend_histogram, jobs.productivity_report])
def test_large_zones_spread_over_tasks(spark, small, without_broadcasts, monkeypatch, job):
    plans = []
    monkeypatch.setattr(jobs, "write_and_read", lambda session, df, *_, **__: plans.append(plan_of(df)) or df)
    plans.append(plan_of(job(spark, small)))
    for plan in plans:
        assert unaggregated_exchanges(plan, {"aoi_id", "year", "season", "measure", "variable"}) == []
    assert any("_part" in plan for plan in plans)


def test_a_report_sums_only_the_blocks_of_its_area(spark, small, without_broadcasts):
    whole = Inputs(spark, small)
    first = whole.features.agg(F.min("aoi_id")).first()[0]
    area = whole.for_zones(whole.features.where(F.col("aoi_id") == first))
    for name in ("season_rasters", "daily_rasters", "phenology"):
        rows, pruned = getattr(whole.tables, name), getattr(area.tables, name)
        assert 0 < pruned.count() < rows.count()
    # Totals come from a window over days and markers: what lies deeper in the plan happens before.
    plan = plan_of(area.totals)
    scan = plan.index("daily_rasters.parquet")
    semi_join = plan.rindex("LeftSemi", 0, scan)
    assert plan.index("Window") < semi_join < scan
    cells = area.zone_cells.select("grid_id", "x", "y").distinct()
    key = ["grid_id", "x", "y", "year", "season"]
    expected = {tuple(r) for r in whole.season_cube_only().join(cells, ["grid_id", "x", "y"], "left_semi").select(*key, "agbp", "wp").collect()}
    assert {tuple(r) for r in area.season_cube_only().join(cells, ["grid_id", "x", "y"], "left_semi").select(*key, "agbp", "wp").collect()} == expected


def test_land_cover_of_all_cells_is_not_broadcast(spark, small):
    lines = plan_of(jobs.productivity_by_land_cover(spark, small)).split("\n")
    sent = [line for n, line in enumerate(lines) if "BroadcastExchange" in line
            and any(re.search("FileScan.*land_cover", other) for other in below(lines, n))]
    assert any("FileScan" in line and "land_cover" in line for line in lines) and sent == []


def test_merges_pick_the_latest_row_without_sorting(spark):
    rows = spark.createDataFrame([(1, 2.0, 1), (1, 3.0, 2)], "k int, v double, loaded_at int")
    latest = latest_by_key(rows, ["k"])
    assert "SortAggregate" not in plan_of(latest) and "ObjectHashAggregate" not in plan_of(latest)
    assert [tuple(r) for r in latest.collect()] == [(1, 3.0, 2)]


def test_season_totals_test_each_delivery_and_code_once(spark, small):
    plan = jobs.season_totals(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "explode" in plan and "size(" not in plan and "regexp_extract" not in plan

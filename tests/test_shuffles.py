"""How often large tables are shuffled, read from the plans that Spark makes for them."""

from __future__ import annotations

import datetime
import re

from cropwater import jobs
from cropwater.functions import spread
from cropwater.functions.calendar import utc_timestamp
from cropwater.functions.spread import TASK_ROWS, deal_out
from cropwater.inputs import Inputs
from cropwater.operators.seasons import season_totals
from cropwater.sources.ingest import latest_daily_mm

DELIVERIES = "grid_id string, variable string, x int, y int, day date, value double, loaded_at timestamp"


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _shuffle_keys(df) -> list[set[str]]:
    """The columns that each hash shuffle deals rows out by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


def _deliveries(spark):
    at = datetime.datetime(2010, 6, 1)
    return spark.createDataFrame([("G", "P", 0, 0, datetime.date(2010, 5, 1), 20.0, at)], DELIVERIES)


def test_ranges_of_deliveries_are_deduplicated_in_one_shuffle(spark):
    assert _shuffles(latest_daily_mm(deal_out(_deliveries(spark), 1, ["grid_id", "y"], ordered=True))) == 1


def test_large_tables_get_more_tasks(spark):
    assert deal_out(_deliveries(spark), 50 * TASK_ROWS, ["x"]).rdd.getNumPartitions() == 51


def test_coverage_deals_out_whole_rows_of_cells(spark, small):
    assert not [keys for keys in _shuffle_keys(jobs.raster_coverage_check(spark, small)) if "x" in keys]


def test_seasons_are_dealt_out_before_they_are_deduplicated(spark, small):
    assert {"grid_id", "y", "year", "season"} in _shuffle_keys(jobs.derive_et(spark, small))


def test_season_totals_shuffle_daily_rows_once(spark, small):
    keys = _shuffle_keys(jobs.season_totals(spark, small))
    assert {"g", "cy", "stretch"} in keys
    assert not [k for k in keys if "pack" in k or "cx" in k]


def test_two_states_of_season_totals_share_one_shuffle(spark, small):
    inp = Inputs(spark, small)
    count = lambda cut: _shuffles(season_totals(inp.windows, inp.daily_delivered, inp.pairs, cut=cut))
    assert count(utc_timestamp("2016-01-01T00:00:00Z")) == count(None)


def test_tasks_of_season_totals_follow_from_the_number_of_rows(spark, small, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 1000)
    tables = Inputs(spark, small).tables
    rows = tables.daily_rasters.count() + tables.phenology.count()
    plan = jobs.season_totals(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(g#\d+, cy#\d+, stretch#\d+L?, (\d+)\)", plan)) == {str(rows // 1000 + 1)}

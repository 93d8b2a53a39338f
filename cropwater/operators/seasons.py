"""Growing seasons: phenology windows and per-window daily totals.

Season totals are an interval join: each fine cell sums its coarse cell's
daily values strictly inside its own (start, end) window.  Joining windows to
days on the cell alone would pair every window with the cell's whole history,
and exploding windows to days multiplies the data by the window length.
Instead the totals are differences of running sums.  Daily rows and windows are
shuffled once, by stretches of coarse cells.  There, one aggregate picks the
latest delivery of each day and packs ten days of a cell into a row.  Per coarse
cell the packed days and the window boundaries are then sorted together, and
each boundary picks up the sum of all days before it.  Work is linear in days
plus windows, and every partition holds whole coarse cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.functions.calendar import dekad_to_date, phenology_code, utc_year
from cropwater.functions.spread import deal_out
from cropwater.operators.grid import coarse_cell

WINDOW_KEY = ["grid_id", "x", "y", "year", "season"]
TOTAL_VARIABLES = ("P", "ET0")
# Days in a row of packed daily values.
PACK = 10
# Neighbouring coarse cells that are shuffled together; rows of a delivery stay in order, so they compress well.
STRETCH = 64
# The dekad index of a cell without a season.
NO_SEASON = 255


def season_windows(phenology_clean: DataFrame) -> DataFrame:
    """Start and end dates per (cell, year, season) from parsed phenology rows."""
    w = (phenology_clean.groupBy(*WINDOW_KEY)
         .agg(F.max(F.when(F.col("edge") == "s", F.col("value"))).alias("start_index"),
              F.max(F.when(F.col("edge") == "e", F.col("value"))).alias("end_index")))
    start = dekad_to_date(F.col("year"), F.col("start_index"))
    end = dekad_to_date(F.col("year"), F.col("end_index"))
    return (w.withColumn("start_date", start).withColumn("end_date", end)
            .withColumn("n_days", F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                                         F.greatest(F.datediff("end_date", "start_date") - 1, F.lit(0)))))


def known_seasons(windows: DataFrame) -> DataFrame:
    """Windows whose start and end were both observed."""
    return windows.where((F.col("start_index") != NO_SEASON) & (F.col("end_index") != NO_SEASON))


def packed_days(daily: DataFrame, keys: Sequence[str], states: dict[str, Column]) -> DataFrame:
    """Ten days of each of ``keys`` in one row: the latest delivered ``raw`` of each as ``d0`` to ``d9``.

    ``states`` maps prefixes of these names to the load times that count; a delivery whose load time is NULL doesn't.
    """
    number = F.unix_date("day")
    of_day = lambda i, loaded: F.when(F.pmod(number, F.lit(PACK)) == i, loaded)
    return (daily.groupBy(*keys, F.floor(number / PACK).cast("int").alias("pack"))
            .agg(*[F.max_by("raw", of_day(i, loaded)).alias(f"{state}d{i}") for state, loaded in states.items() for i in range(PACK)]))


def season_totals(windows: DataFrame, daily: DataFrame, grid_pairs: DataFrame, mask_before_sum: bool = False,
                  variables: Sequence[str] = TOTAL_VARIABLES, cut: Column | None = None, size: int | None = None) -> DataFrame:
    """Sum daily values, by default P and ET0, over each fine cell's window (both bounds excluded).

    ``daily`` holds valid coarse cells' values (``raw``) with ``loaded_at``; the
    latest delivery of a day counts.  By default nodata is masked after
    summing, so one nodata sentinel voids the whole season rather than
    silently shortening it: a season is NULL when no day contributes, or
    the raw sum is NaN or negative.  ``mask_before_sum``
    drops NULL, NaN and negative days first instead.  Totals are in mm
    (raw x 0.1).  With ``cut``, ``old_total_mm`` and ``old_n_days`` tell what the
    deliveries before that moment alone give.  ``size`` is about the number of rows
    to sum; with it, tasks stay small enough for memory however large the tables are.
    """
    cell, loaded = ["g", "cx", "cy", "stretch"], F.col("loaded_at")
    states = {"": loaded} if cut is None else {"": loaded, "old_": F.when(loaded < cut, loaded)}
    # Cells without a coarse cell get one of their own that has no days.
    bounds = located_windows(windows, grid_pairs).select(
        F.coalesce("l1_grid_id", "grid_id").alias("g"), F.coalesce("x1", -1 - F.col("x")).alias("cx"),
        F.coalesce("y1", -1 - F.col("y")).alias("cy"),
        F.struct(*WINDOW_KEY, F.unix_date("start_date").alias("first"), F.unix_date("end_date").alias("end")).alias("window"))
    delivered = daily.where(F.col("variable").isin(*variables)).select(
        F.col("grid_id").alias("g"), F.col("x").alias("cx"), F.col("y").alias("cy"), "variable", "day", "raw", "loaded_at")
    # What changes from cell to cell stands last and together, so that rows compress well.
    located = bounds.unionByName(delivered, allowMissingColumns=True).select(
        "g", "cy", F.floor(F.col("cx") / STRETCH).alias("stretch"), "variable", "day", "loaded_at", "window", "raw", "cx")
    near = ["g", "cy", "stretch"]
    dealt = located.repartition(*near) if size is None else deal_out(located, size, near)
    # A window has no day, so it stays a row of its own.
    rows = packed_days(dealt, [*cell, "variable", "window"], states)
    days = [f"{state}d{i}" for state in states for i in range(PACK)]

    # A boundary's running sum counts the days before it; the window's total is the one at its end minus
    # the one at the day after its start.  An empty window counts nothing.
    first, end = F.col("window.first"), F.col("window.end")
    sign = F.when(end > first + 1, 1).otherwise(0)
    item = lambda variable, day, sign: F.struct(variable.alias("variable"), day.alias("day"), sign.alias("sign"))
    boundaries = F.array(*[item(F.lit(v), day, s) for v in variables for day, s in ((first + 1, -sign), (end, sign))])
    def measures(value):
        """What a day adds to the sum, the number of days and the number of NaN."""
        if mask_before_sum:
            value = F.when((value >= 0) & ~F.isnan(value), value)
        # Short expressions: Java runs what is too long for its compiler many times slower.
        return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)), value.isNotNull().cast("int"), F.isnan(value).cast("int")

    def added(value_of_day):
        """The measures of ten days together, for each state."""
        return {f"{state}{name}": sum(parts[1:], parts[0]) for state in states
                for name, parts in zip("SCN", zip(*(measures(value_of_day(f"{state}d{i}", i)) for i in range(PACK))))}

    pack_row = F.array(item(F.col("variable"), F.col("pack") * PACK, F.lit(None).cast("int")))
    whole, is_pack = added(lambda name, i: F.col(f"packed.{name}")), F.col("pack").isNotNull()
    # A boundary carries no days, which keeps its row small.
    marked = rows.select(*cell, "window", F.when(is_pack, pack_row).otherwise(boundaries).alias("items"),
                         F.when(is_pack, F.struct("pack", *days)).alias("packed"))
    # No list is empty.  Plain explode would have Spark build the list of every delivery as it is read, to test that.
    marked = (marked.select("*", F.explode_outer("items").alias("i")).select(*cell, "window", "packed", "i.*")
              .withColumns(whole | {"at": F.floor(F.col("day") / PACK), "place": F.xxhash64("g", "cx", "cy", "variable")}))

    # Spark sorts fastest where the first key, a number, tells most rows apart.
    running = (Window.partitionBy("place", *cell, "variable").orderBy("at", F.col("sign").isNotNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prefixed = (marked.select(*cell, "variable", "window", "sign", "day", "at", F.last("packed", ignorenulls=True).over(running).alias("latest"),
                              *[F.sum(c).over(running).alias(c) for c in whole])
                .where(F.col("sign").isNotNull()))
    # The running sums include all ten days of the boundary's own row; those from the boundary on are taken off.
    beyond = lambda i: (F.col("latest.pack") == F.col("at")) & (F.col("day") - F.col("at") * PACK <= i)
    late = added(lambda name, i: F.when(beyond(i), F.col(f"latest.{name}")))
    before = {c: F.col(c) - late[c] for c in whole}
    # Grouping by the coarse cell, too, keeps the rows where they are.
    sums = (prefixed.withColumns(before).groupBy(*cell, "window", "variable")
            .agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in whole]))
    totals = [column for state in states for column in (
        F.when((F.col(f"{state}C") > 0) & (F.col(f"{state}N") == 0) & (F.col(f"{state}S") >= 0),
               F.col(f"{state}S") * 0.1).alias(f"{state}total_mm"),
        F.col(f"{state}C").cast("int").alias(f"{state}n_days"))]
    return sums.select(*[f"window.{k}" for k in WINDOW_KEY], "variable", *totals)


def located_windows(windows: DataFrame, grid_pairs: DataFrame) -> DataFrame:
    """Windows with known dates and the coarse cell of their fine cell."""
    known = windows.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return coarse_cell(known.select(*WINDOW_KEY, "start_date", "end_date"), grid_pairs)


def coarse_years(windows: DataFrame, grid_pairs: DataFrame) -> DataFrame:
    """The coarse cells and calendar years (grid_id, x, y, year) whose days can lie in ``windows``."""
    years = F.sequence(F.year("start_date"), F.greatest(F.year("start_date"), F.year("end_date")))
    return (located_windows(windows, grid_pairs).where(F.col("x1").isNotNull())
            .select(F.col("l1_grid_id").alias("grid_id"), F.col("x1").alias("x"), F.col("y1").alias("y"),
                    F.explode(years).alias("year")).distinct())


def windows_touched(windows: DataFrame, grid_pairs: DataFrame, days: DataFrame) -> DataFrame:
    """Window keys whose open interval contains one of the given coarse cell-days.

    ``days`` carries ``grid_id, x, y, day`` of a coarse grid.  Windows are
    keyed by each calendar year they touch (at most two) and meet that year's
    days as one row, so the join makes no row for each pair of window and day.
    """
    d = (days.groupBy(F.col("grid_id").alias("l1_grid_id"), F.col("x").alias("x1"), F.col("y").alias("y1"), F.year("day").alias("bucket"))
         .agg(F.collect_set("day").alias("days")))
    w = located_windows(windows, grid_pairs).withColumn(
        "bucket", F.explode(F.sequence(F.year("start_date"), F.greatest(F.year("end_date"), F.year("start_date")))))
    return (w.join(d, ["l1_grid_id", "x1", "y1", "bucket"])
            .where(F.exists("days", lambda day: (day > F.col("start_date")) & (day < F.col("end_date"))))
            .select(*WINDOW_KEY).distinct())


def season_calendar(images: DataFrame) -> DataFrame:
    """Seasons each fine grid is analysed for: every year of its WP images x {1, 2}."""
    span = (images.where(F.col("variable") == "WP")
            .groupBy("grid_id")
            .agg(F.min(utc_year(F.col("time_start"))).alias("y0"),
                 F.max(utc_year(F.col("time_start"))).alias("y1")))
    cal = (span.select("grid_id", F.explode(F.sequence("y0", "y1")).alias("year"))
           .select("grid_id", "year", F.explode(F.array(F.lit(1), F.lit(2))).alias("season")))
    return cal.select("grid_id", "year", "season",
                      phenology_code(F.col("year"), F.col("season"), "X").alias("code"),
                      phenology_code(F.col("year"), F.col("season"), "s").alias("start_code"),
                      phenology_code(F.col("year"), F.col("season"), "e").alias("end_code"))

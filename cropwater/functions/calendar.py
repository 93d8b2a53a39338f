"""Calendar expressions: UTC dates, dekad indices and season codes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phenology codes look like L2_PHE_13s1_s: two-digit year after 2000, the
# season number, then the edge ('s' start, 'e' end).  Season lookup codes use
# the placeholder 'X' for the edge.
PHENOLOGY_CODE = r"^L2_PHE_([0-9]{2})s([12])_([se])$"
PHENOLOGY_PREFIX = "L2_PHE_"

DEKAD_DAYS = 10


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_timestamp(iso: str) -> Column:
    """A timestamp literal given in UTC, independent of the session zone."""
    moment = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(moment.timestamp()))


def dekad_to_date(year: Column, index: Column) -> Column:
    """Date of a 1-based dekad index counted from 1 January of ``year - 1``.

    Steps are exactly ten days, so index 37 falls on 27 December of the
    preceding year in a common year.  NULL index gives NULL.
    """
    origin = F.make_date(year - 1, F.lit(1), F.lit(1))
    return F.date_add(origin, ((index - 1) * DEKAD_DAYS).cast("int"))


def phenology_code(year: Column, season: Column, edge: Column | str) -> Column:
    """Lookup code such as L2_PHE_09s2_X for a year and season."""
    edge_col = F.lit(edge) if isinstance(edge, str) else edge
    return F.concat(F.lit(PHENOLOGY_PREFIX), F.lpad((year % 100).cast("string"), 2, "0"),
                    F.lit("s"), season.cast("string"), F.lit("_"), edge_col)

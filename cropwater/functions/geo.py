"""Geometry expressions for north-up longitude/latitude grids and polygons.

Cells are addressed by integer ``(x, y)``: ``x`` counts columns east from the
grid origin ``lon0`` and ``y`` counts rows south from ``lat0`` (``dy < 0``).
Joins always use the integer keys, never floating-point coordinates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used for ground areas, in metres (authalic radius).
EARTH_RADIUS_M = 6371007.181


def cell_centre_lon(lon0: Column, dx: Column, x: Column) -> Column:
    return lon0 + (x + 0.5) * dx


def cell_centre_lat(lat0: Column, dy: Column, y: Column) -> Column:
    return lat0 + (y + 0.5) * dy


def cell_area_m2(lat0: Column, dx: Column, dy: Column, y: Column) -> Column:
    """Area of a cell on the sphere: R^2 |dx| |sin(top) - sin(bottom)|."""
    top = F.radians(lat0 + y * dy)
    bottom = F.radians(lat0 + (y + 1) * dy)
    return (F.lit(EARTH_RADIUS_M) ** 2) * F.abs(F.radians(dx)) * F.abs(F.sin(top) - F.sin(bottom))


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as structs (lon1, lat1, lon2, lat2); rings close implicitly.

    A ring stored closed yields one extra zero-length edge, which never
    crosses a scan line and so changes nothing.
    """
    n = F.size(ring)
    return F.when(n < 2, F.array()).otherwise(F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.element_at(ring, i + 1)["lon"].alias("lon1"),
            F.element_at(ring, i + 1)["lat"].alias("lat1"),
            F.element_at(ring, ((i + 1) % n) + 1)["lon"].alias("lon2"),
            F.element_at(ring, ((i + 1) % n) + 1)["lat"].alias("lat2"),
        )))


def crosses(e: Column, lat: Column) -> Column:
    """Whether an edge crosses a line of latitude; an end on the line belongs to the side below."""
    return (e["lat1"] > lat) != (e["lat2"] > lat)


def crossing_lon(e: Column, lat: Column) -> Column:
    return e["lon1"] + (lat - e["lat1"]) * (e["lon2"] - e["lon1"]) / (e["lat2"] - e["lat1"])


def adaptive_factor(area_m2: Column, small_m2: float = 50_000.0, large_m2: float = 625_000_000.0,
                    low: float = 0.1, high: float = 1.0) -> Column:
    """Export-scale factor rising linearly from ``low`` at ``small_m2`` to ``high`` at ``large_m2``.

    Clamped at both ends; NULL area gives NULL (``least``/``greatest`` would
    otherwise skip the NULL).
    """
    frac = (area_m2 - small_m2) / F.lit(large_m2 - small_m2)
    clamped = F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0))
    return F.when(area_m2.isNull(), None).otherwise(F.lit(low) + F.lit(high - low) * clamped)


def degrees_to_radians(value: float) -> float:
    return value * math.pi / 180.0

"""Geodesy and geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for every haversine distance.
EARTH_RADIUS_M = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two WGS-84 points in degrees.

    The ``asin`` argument is capped at 1 so rounding never produces NaN.
    Null in any input gives null.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def point_in_ring(lon, lat, ring) -> Column:
    """Even-odd point-in-polygon test of (lon, lat) against ``ring``.

    ``ring`` is an array of ``struct<lon, lat>``, read as closed: the edge from
    the last vertex back to the first is always tested (it has zero length when
    the ring is already closed, and a zero-length edge never crosses the ray).
    lon and lat are treated as plane coordinates. A horizontal ray towards +lon
    is cast from the point and edge crossings are counted with ``aggregate``.
    """
    x, y, r = _col(lon), _col(lat), _col(ring)
    n = F.size(r)

    def crossing(acc, i):
        a = F.element_at(r, i + 1)
        b = F.element_at(r, F.when(i + 1 == n, F.lit(1)).otherwise(i + 2))
        ya, yb = a["lat"], b["lat"]
        xa, xb = a["lon"], b["lon"]
        straddles = (ya > y) != (yb > y)
        x_cross = xa + (xb - xa) * (y - ya) / (yb - ya)
        hit = F.when(straddles, F.when(x < x_cross, F.lit(1)).otherwise(F.lit(0))).otherwise(F.lit(0))
        return acc + hit

    crossings = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), crossing)
    return F.when(x.isNull() | y.isNull() | r.isNull() | (n < 3), F.lit(False)).otherwise(
        crossings % 2 == 1
    )

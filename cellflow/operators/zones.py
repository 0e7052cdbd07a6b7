"""Zone assignment of cells by point-in-polygon, as a tiled equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.geo import point_in_ring
from cellflow.operators.joins import broadcast_if_small

# Side of the square tiles (degrees) used to pair cells with candidate zones.
DEFAULT_TILE_DEG = 0.05


def assign_zones(cells: DataFrame, zones: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """One row per cell: ``cell_id, zone_id, district_id``.

    The zone is the smallest ``zone_id`` whose ring contains the cell's point by
    the even-odd rule (rings read as closed); null when no ring contains it or
    the cell has no position. Instead of testing every cell against every zone,
    each zone is expanded to the grid tiles its bounding box covers and each
    cell to its one tile, so the candidate pairs come from an equi-join on the
    tile and only they run the polygon test.
    """
    def tile(c):
        return F.floor(c / F.lit(tile_deg)).cast("bigint")

    lons = F.transform("ring", lambda p: p["lon"])
    lats = F.transform("ring", lambda p: p["lat"])
    zone_tiles = (
        zones.where(F.col("ring").isNotNull() & (F.size("ring") >= 3))
        .select("zone_id", "district_id", "ring",
                F.array_min(lons).alias("_x0"), F.array_max(lons).alias("_x1"),
                F.array_min(lats).alias("_y0"), F.array_max(lats).alias("_y1"))
        .withColumn("_tx", F.explode(F.sequence(tile(F.col("_x0")), tile(F.col("_x1")))))
        .withColumn("_ty", F.explode(F.sequence(tile(F.col("_y0")), tile(F.col("_y1")))))
        .where(F.col("_tx").isNotNull() & F.col("_ty").isNotNull())
        .select("zone_id", "district_id", "ring", "_tx", "_ty")
    )
    located = cells.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "cell_id", "lon", "lat", tile(F.col("lon")).alias("_tx"), tile(F.col("lat")).alias("_ty")
    )
    hits = (
        located.join(broadcast_if_small(zone_tiles), ["_tx", "_ty"])
        .where(point_in_ring(F.col("lon"), F.col("lat"), F.col("ring")))
        .groupBy("cell_id")
        .agg(F.min(F.struct("zone_id", "district_id")).alias("_z"))
    )
    return (
        cells.select("cell_id")
        .join(hits, "cell_id", "left")
        .select("cell_id", F.col("_z.zone_id").alias("zone_id"), F.col("_z.district_id").alias("district_id"))
    )


def cell_dimension(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Cells with a position, with their zone and district: the lookup table that
    records are joined to. ``cell_id, lon, lat, zone_id, district_id``."""
    zoned = assign_zones(cells, zones)
    return (
        cells.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select("cell_id", "lon", "lat")
        .join(zoned, "cell_id", "left")
    )

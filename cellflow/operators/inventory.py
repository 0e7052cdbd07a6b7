"""The cell inventory and its change log: current table, versions, as-of lookup.

The change log is applied per cell in order of (change_ts, change_id). Every
step is a window over one cell's changes, so the work is bounded by how often
a single cell changes, never by the size of the log or the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.joins import broadcast_if_small
from cellflow.operators.zones import assign_zones

ATTRIBUTES = ["radio", "lac", "ci", "lon", "lat", "azimuth"]
CELL_COLUMNS = ["cell_id", "site_id", "radio", "lac", "ci", "lon", "lat", "azimuth"]


def applied_changes(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """The state of each cell after each change of the log.

    Returns one row per cell and step: the initial inventory row (``change_ts``
    null) and every change, with ``applied``, ``exists_after`` and the
    attributes after the step. Copies of a change count once. An ``add`` on a
    missing cell creates it with the given attributes; ``add`` and ``modify``
    on an existing cell overwrite the non-null attributes; ``retire`` removes
    an existing cell; anything else is ignored.
    """
    log = updates.dropDuplicates(["change_id"]).select(
        "cell_id", "change_ts", "change_id", "action", *ATTRIBUTES
    ).withColumn("site_id", F.lit(None).cast("bigint"))
    initial = cells.select(
        "cell_id", F.lit(None).cast("timestamp_ntz").alias("change_ts"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit("initial").alias("action"), *ATTRIBUTES, "site_id",
    )
    steps = initial.unionByName(log)
    order = [F.col("change_ts").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    w = Window.partitionBy("cell_id").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    act = F.col("action")
    presence = F.when(act.isin("initial", "add"), F.lit(True)).when(act == "retire", F.lit(False))
    steps = steps.withColumn(
        "_exists_before", F.coalesce(F.last(presence, ignorenulls=True).over(before), F.lit(False))
    )
    applied = (act == "initial") | (act == "add") | (act.isin("modify", "retire") & F.col("_exists_before"))
    creation = (act == "initial") | ((act == "add") & ~F.col("_exists_before"))
    steps = steps.withColumns({"applied": applied, "_creation": creation})
    steps = steps.withColumn(
        "exists_after",
        F.when(F.col("applied"), presence).otherwise(F.lit(None)),
    ).withColumn(
        "exists_after", F.coalesce(F.last("exists_after", ignorenulls=True).over(upto), F.lit(False))
    )
    steps = steps.withColumn("_generation", F.sum(F.col("_creation").cast("int")).over(upto))
    gen = Window.partitionBy("cell_id", "_generation").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = {}
    for a in ATTRIBUTES + ["site_id"]:
        candidate = F.when(F.col("_creation") | (F.col("applied") & F.col(a).isNotNull()), F.struct(F.col(a).alias("v")))
        values[a] = F.last(candidate, ignorenulls=True).over(gen)["v"]
    steps = steps.withColumns(values)
    steps = steps.withColumn(
        "site_id",
        F.when(F.col("exists_after"), F.coalesce(F.col("site_id"), F.shiftright("cell_id", 8))),
    )
    return steps.drop("_exists_before", "_creation", "_generation")


def cell_inventory_merge(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """The inventory after the whole change log: one row per existing cell, with
    ``updated_ts`` = time of the last applied change (null if none).

    ``cells`` may be the result of an earlier merge: cells that this log does
    not change keep their ``updated_ts``.
    """
    steps = applied_changes(cells, updates)
    last = steps.groupBy("cell_id").agg(
        F.max(F.struct(
            F.coalesce(F.col("change_ts"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("_t"),
            F.coalesce(F.col("change_id"), F.lit(-(2 ** 62))).alias("_i"),
            *[F.col(c) for c in ["exists_after", "site_id", *ATTRIBUTES]],
        )).alias("_s"),
        F.max(F.when(F.col("applied") & (F.col("action") != "initial"), F.col("change_ts"))).alias("updated_ts"),
    )
    merged = last.where(F.col("_s.exists_after")).select(
        "cell_id", *[F.col(f"_s.{c}").alias(c) for c in ["site_id", *ATTRIBUTES]], "updated_ts"
    )
    if "updated_ts" not in cells.columns:
        return merged
    earlier = cells.select("cell_id", F.col("updated_ts").alias("_earlier"))
    return merged.join(earlier, "cell_id", "left").withColumn(
        "updated_ts", F.coalesce("updated_ts", "_earlier")).drop("_earlier")


def cell_inventory_history(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of every cell with their validity interval [valid_from, valid_to).

    Initial versions start in the open past (null). Each applied change closes
    the current version; unless the cell no longer exists, a new version
    starts. Of several changes of one cell at one time only the state after
    the last forms a version.
    """
    steps = applied_changes(cells, updates).where(F.col("applied"))
    last_at_ts = Window.partitionBy("cell_id", "change_ts").orderBy(F.col("change_id").desc_nulls_last())
    bounds = steps.withColumn("_r", F.row_number().over(last_at_ts)).where(F.col("_r") == 1).drop("_r")
    w = Window.partitionBy("cell_id").orderBy(F.col("change_ts").asc_nulls_first())
    bounds = bounds.withColumn("valid_to", F.lead("change_ts").over(w))
    return bounds.where(F.col("exists_after")).select(
        "cell_id", F.col("change_ts").alias("valid_from"), "valid_to", "site_id", *ATTRIBUTES
    )


def zone_versions(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Cell versions with the zone of their position (by :func:`assign_zones`)."""
    # A version is known by its cell and start; the open start leaves the cell alone.
    keyed = history.withColumn("_vid", F.concat_ws("@", "cell_id", "valid_from"))
    z = assign_zones(keyed.select(F.col("_vid").alias("cell_id"), "lon", "lat"), zones)
    return keyed.join(z.withColumnRenamed("cell_id", "_vid"), "_vid", "left").drop("_vid")


def locate_as_of(records: DataFrame, history: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach to each record the position and zone of its cell's version valid
    at the record's time; records without such a version, or whose version has
    no position, are dropped.

    The versions table is small (one row per cell change) and is broadcast
    after a size check; the equi-join on cell_id is followed by the interval
    test, and each cell has only a handful of versions.
    """
    v = zone_versions(history.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), zones)
    v = broadcast_if_small(v.select("cell_id", "valid_from", "valid_to", "lon", "lat", "zone_id"))
    j = records.join(v, "cell_id").where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ts")))
        & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    )
    return j.select("record_id", "subscriber_id", "ts", "cell_id", "lon", "lat", "zone_id")

"""The cell inventory change log against a plain replay of the log, one change at a time."""

import os

import pytest
from pyspark.sql import functions as F

from cellflow.operators import inventory
from cellflow.sources.tables import load_table

ATTRS = ["radio", "lac", "ci", "lon", "lat", "azimuth"]


def replay(cells, changes):
    """Apply changes in (change_ts, change_id) order to a dict of cells."""
    state = {c["cell_id"]: dict(c) for c in cells}
    updated = {}
    seen = set()
    for ch in sorted(changes, key=lambda r: (r["change_ts"], r["change_id"])):
        if ch["change_id"] in seen:
            continue
        seen.add(ch["change_id"])
        cid, act = ch["cell_id"], ch["action"]
        if act == "add":
            if cid in state:
                state[cid].update({a: ch[a] for a in ATTRS if ch[a] is not None})
            else:
                state[cid] = {"cell_id": cid, "site_id": cid // 256, **{a: ch[a] for a in ATTRS}}
            updated[cid] = ch["change_ts"]
        elif act == "modify" and cid in state:
            state[cid].update({a: ch[a] for a in ATTRS if ch[a] is not None})
            updated[cid] = ch["change_ts"]
        elif act == "retire" and cid in state:
            del state[cid]
            updated[cid] = ch["change_ts"]
    return {cid: {**row, "updated_ts": updated.get(cid)} for cid, row in state.items()}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    return load_table(spark, folder, "cells"), load_table(spark, folder, "cell_updates")


@pytest.mark.parametrize("offset", [0, 2**60])
def test_merge_equals_replay(tables, offset):
    """Also with ids that are too large to be exact as floating-point numbers."""
    cells, updates = (t.withColumn("cell_id", F.col("cell_id") + F.lit(offset).cast("bigint")) for t in tables)
    expected = replay([r.asDict() for r in cells.collect()], [r.asDict() for r in updates.collect()])
    got = {r["cell_id"]: r.asDict() for r in inventory.cell_inventory_merge(cells, updates).collect()}
    assert got.keys() == expected.keys()
    for cid, row in expected.items():
        assert got[cid] == row, cid


def test_history_laws(tables):
    cells, updates = tables
    history = inventory.cell_inventory_history(cells, updates)
    current = history.where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")
    merged = inventory.cell_inventory_merge(cells, updates).drop("updated_ts")
    assert current.exceptAll(merged).count() == 0 and merged.exceptAll(current).count() == 0
    a, b = history.alias("a"), history.alias("b")
    overlaps = a.join(b, (F.col("a.cell_id") == F.col("b.cell_id"))
                      & (F.coalesce(F.col("a.valid_from"), F.lit("0001-01-01").cast("timestamp_ntz"))
                         < F.coalesce(F.col("b.valid_from"), F.lit("0001-01-01").cast("timestamp_ntz")))
                      & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0


def test_log_in_two_slices_equals_one_pass(tables):
    cells, updates = tables
    cut = "2024-03-18 00:00:00"
    once = inventory.cell_inventory_merge(cells, updates)
    first = inventory.cell_inventory_merge(cells, updates.where(F.col("change_ts") < cut))
    second = inventory.cell_inventory_merge(first, updates.where(F.col("change_ts") >= cut))
    assert once.exceptAll(second).count() == 0 and second.exceptAll(once).count() == 0

"""Shared derivations for the queries over one data folder.

Each query builds one plan from the raw tables; the intermediate steps
(clean records, visits, stays, trips, anchors) are built here once per query
object so a query that needs several of them shares their lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import cleaning, subscriber, trajectory, zones
from cellflow.operators import sequence as seq
from cellflow.session import materialize
from cellflow.sources.tables import load_table


class Inputs:
    """Lazily derived tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str, split_rows: int = seq.DEFAULT_SPLIT_ROWS):
        self.spark = spark
        self.folder = folder
        self.split_rows = split_rows
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = load_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def signals(self) -> DataFrame:
        return self.table("signals")

    @property
    def cells(self) -> DataFrame:
        return self.table("cells")

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @cached_property
    def cell_zones(self) -> DataFrame:
        return zones.assign_zones(self.cells, self.zones)

    @cached_property
    def cell_dim(self) -> DataFrame:
        return materialize(zones.cell_dimension(self.cells, self.zones))

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_rows(self.signals)

    @cached_property
    def deduplicated(self) -> DataFrame:
        return cleaning.deduplicate(self.valid)

    @cached_property
    def located(self) -> DataFrame:
        """Valid, deduplicated records at cells with a position (no drift cleaning)."""
        return cleaning.locate(self.deduplicated, self.cell_dim)

    @cached_property
    def deduplicated_bucketed(self) -> DataFrame:
        """Deduplicated valid records with ``_bucket`` for ordered steps."""
        return cleaning.deduplicate_in_buckets(self.valid, self.split_rows)

    @cached_property
    def prepared(self) -> DataFrame:
        return cleaning.prepare(self.signals, self.cell_dim, split_rows=self.split_rows)

    @cached_property
    def drift_free(self) -> DataFrame:
        return cleaning.remove_drift(self.prepared)

    @cached_property
    def ping_pong(self) -> DataFrame:
        return cleaning.suppress_ping_pong(self.drift_free)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean records with ``_bucket`` kept for the ordered steps downstream."""
        cols = [c for c in self.ping_pong.columns if c not in ("orig_cell_id", "is_bounce")]
        return self.ping_pong.select(*cols)

    @cached_property
    def visits(self) -> DataFrame:
        return trajectory.cell_visits(self.clean, keep_bucket=True)

    @cached_property
    def stays(self) -> DataFrame:
        return trajectory.detect_stays(self.visits, keep_bucket=True)

    @cached_property
    def steps(self) -> DataFrame:
        return trajectory.step_metrics(self.clean)

    @cached_property
    def trips(self) -> DataFrame:
        return trajectory.extract_trips(self.stays)

    @cached_property
    def anchors(self) -> DataFrame:
        return subscriber.home_work(self.stays)

    @cached_property
    def positions(self) -> DataFrame:
        return trajectory.positions_at(self.clean)

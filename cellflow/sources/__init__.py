"""Reading the input tables and writing results."""

from cellflow.sources.tables import load_table, load_tables

__all__ = ["load_table", "load_tables"]

"""Sources and sinks: input tables, the cell store, the name registry and file outputs."""

from cellar.sources.registry import FeatureRegistry, NameClashError, name_clashes
from cellar.sources.sinks import (
    export_lines,
    overwrite_partition,
    overwrite_partitions,
    read_lines,
    read_partitioned,
)
from cellar.sources.store import FeatureStore, as_cells
from cellar.sources.tables import partition_scan, read_table, register_views, sql_source

__all__ = [
    "FeatureRegistry",
    "FeatureStore",
    "NameClashError",
    "as_cells",
    "export_lines",
    "name_clashes",
    "overwrite_partition",
    "overwrite_partitions",
    "partition_scan",
    "read_lines",
    "read_partitioned",
    "read_table",
    "register_views",
    "sql_source",
]

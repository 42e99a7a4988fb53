"""Sources and sinks: table readers, the clean-layer writer and the feed reader."""

from crease.sources.feed import read_feed
from crease.sources.tables import (conform, create_table, read_batch, read_staged, scan_table,
                                   table_path, within_limits, write_batch)

__all__ = ["conform", "create_table", "read_batch", "read_feed", "read_staged", "scan_table",
           "table_path", "within_limits", "write_batch"]

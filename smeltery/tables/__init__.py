"""Parquet-backed tables with atomic commits, so readers never see a partial write.

Each table supports one writer at a time and, like Structured Streaming checkpoints, requires a
file system with atomic renames.
"""

from smeltery.tables.append import AppendTable
from smeltery.tables.keyed import KeyedTable
from smeltery.tables.snapshot import SnapshotTable

__all__ = ["AppendTable", "KeyedTable", "SnapshotTable"]

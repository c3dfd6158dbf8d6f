"""Readers and writers: input tables, versioned cell tables and CSV sinks."""

from itemrec.sources.cells import CellTable
from itemrec.sources.tables import read_table, read_tables

__all__ = ["CellTable", "read_table", "read_tables"]

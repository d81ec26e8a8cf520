"""Declared schemas, readers and writers for the raw exports."""

from convene.sources.schemas import SCHEMAS
from convene.sources.tables import read_table, write_table

__all__ = ["SCHEMAS", "read_table", "write_table"]

"""Schemas, table loading, and file readers and writers."""
from reviewlens.sources.tables import read_table

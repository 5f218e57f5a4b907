"""Reading the museum tables and writing snapshots."""

from vitrina.sources.tables import read_table, read_tables, typed_load
from vitrina.sources.specs import SPECS, SUPPLIED_TABLES

__all__ = ["read_table", "read_tables", "typed_load", "SPECS", "SUPPLIED_TABLES"]

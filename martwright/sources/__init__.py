"""Reading and writing the warehouse's files."""

from martwright.sources.inputs import RetailInputs
from martwright.sources.publish import publish_tables, read_published
from martwright.sources.tables import ensure_disjoint, read_table, write_table

__all__ = [
    "RetailInputs",
    "ensure_disjoint",
    "publish_tables",
    "read_published",
    "read_table",
    "write_table",
]

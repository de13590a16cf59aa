"""Table schemas, readers and sinks."""

from .schemas import SCHEMAS, TABLE_NAMES
from .tables import Tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table"]

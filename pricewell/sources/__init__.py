"""Reading the input tables and the stored price tables."""

from pricewell.sources.tables import read_table, table_path
from pricewell.sources.store import TableStore

__all__ = ["read_table", "table_path", "TableStore"]

"""Reading the order tables and the nested order store."""

from orderlake.sources.store import OrderStore
from orderlake.sources.tables import read_table

__all__ = ["OrderStore", "read_table"]

"""DataFrame-to-DataFrame building blocks and the layered table store."""

from strata.operators.conform import conform, require_columns
from strata.operators.tables import BRONZE, GOLD, QUARANTINE, SILVER, TableStore

__all__ = ["BRONZE", "GOLD", "QUARANTINE", "SILVER", "TableStore", "conform", "require_columns"]

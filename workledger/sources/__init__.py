"""Sources: typed scans of the stored tables and streaming reads."""

from workledger.sources.tables import SchemaMismatch, Tables, distinct_rows, scan_typed, table_path

__all__ = ["SchemaMismatch", "Tables", "distinct_rows", "scan_typed", "table_path"]

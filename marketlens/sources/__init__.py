"""Sources and sinks: raw table bundles, CSV readers, Parquet, catalog and JDBC."""

from marketlens.sources.csv import read_csv_inferred, read_csv_typed
from marketlens.sources.discovery import discover_schemas
from marketlens.sources.tables import ShopTables, bind_schema, load_tables

__all__ = [
    "ShopTables",
    "bind_schema",
    "discover_schemas",
    "load_tables",
    "read_csv_inferred",
    "read_csv_typed",
]

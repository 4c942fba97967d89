"""Declared schemas, readers, ingest and Parquet sinks."""

from mercado.sources.schemas import ORDINAL, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from mercado.sources.tables import (
    ingest_csv_tables,
    ingest_raw_tables,
    parse_timestamps,
    read_csv_tables,
    read_raw_table,
    read_raw_tables,
    read_table,
    verify_roundtrip,
    write_table,
    write_typed_tables,
)

__all__ = [
    "ORDINAL", "PRIMARY_KEYS", "SCHEMAS", "TABLE_NAMES",
    "ingest_csv_tables", "ingest_raw_tables", "parse_timestamps", "read_csv_tables",
    "read_raw_table", "read_raw_tables", "read_table", "verify_roundtrip", "write_table",
    "write_typed_tables",
]

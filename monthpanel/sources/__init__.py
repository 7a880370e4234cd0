"""Input schemas, readers and sinks."""

from monthpanel.sources.schemas import SCHEMAS, TARGET_COLS
from monthpanel.sources.tables import (
    MissingColumnError, conform, read_keys_csv, read_parquet, read_table, table_path,
    write_csv, write_parquet,
)

__all__ = ["SCHEMAS", "TARGET_COLS", "MissingColumnError", "conform", "read_keys_csv",
           "read_parquet", "read_table", "table_path", "write_csv", "write_parquet"]

"""Table schemas, readers and writers."""

from telemetry_spark.sources.tables import (
    SCHEMAS,
    Telemetry,
    load_telemetry,
    read_table,
    table_path,
)
from telemetry_spark.sources.files import (
    append_table,
    checkpointed,
    overwrite_partitions,
    read_csv,
    read_parquet_table,
    run_folder,
    shared_folder,
    write_csv,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "Telemetry",
    "load_telemetry",
    "read_table",
    "table_path",
    "append_table",
    "checkpointed",
    "overwrite_partitions",
    "read_csv",
    "read_parquet_table",
    "run_folder",
    "shared_folder",
    "write_csv",
    "write_table",
]

"""The warehouse: declared tables, a versioned Parquet store and load audit."""

from rollbook.warehouse.audit import LoadFailed, LoadResult, run_audited, utc_now
from rollbook.warehouse.store import TableStore, merge_by_key
from rollbook.warehouse.tables import ALL_TABLES, TableSpec, snapshot_spec

__all__ = [
    "LoadFailed",
    "LoadResult",
    "run_audited",
    "utc_now",
    "TableStore",
    "merge_by_key",
    "ALL_TABLES",
    "TableSpec",
    "snapshot_spec",
]

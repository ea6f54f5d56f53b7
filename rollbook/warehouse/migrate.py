"""Schema migration of stored tables.

Parquet tables cannot drop or retype columns in place, so a migration
reads the table as it stands under its old spec and writes it as a new
commit under the new spec: added columns take their default (or NULL),
dropped columns are left out, and a widened key is checked to still hold.
Stored rows are kept; the old commits stay until removed by an operator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import require_valid_keys
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import TableSpec


def migrate(store: TableStore, old: TableSpec, new: TableSpec, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Rewrite table `old.name` under spec `new`; returns the migrated rows."""
    if old.name != new.name:
        raise ValueError("a migration keeps the table name")
    defaults = dict(defaults or {})
    stored = store.read(old)
    present = set(stored.columns)
    cols = []
    for f in new.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    migrated = stored.select(*cols)
    if new.key:
        require_valid_keys(migrated, new.key, new.name)
    if new.partition_by is not None:
        store.replace_partitions(new, migrated)
    else:
        store.overwrite(new, migrated)
    return store.read(new)


def added_columns(old: TableSpec, new: TableSpec) -> list[str]:
    """Columns the new spec has and the old one lacks."""
    return [c for c in new.column_names if c not in old.column_names]


def dropped_columns(old: TableSpec, new: TableSpec) -> list[str]:
    """Columns the old spec has and the new one lacks."""
    return [c for c in old.column_names if c not in new.column_names]

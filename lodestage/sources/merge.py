"""Bringing a stored table up to date with new records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodestage.sources.schemas import DeclaredSchema
from lodestage.sources.tables import LoadResult, Warehouse


def merge_records(tables: Warehouse, records: DataFrame, name: str, key: str, schema: DeclaredSchema) -> LoadResult:
    """Replace the rows of table ``name`` that share their ``key`` with a new record.

    All new records with a key take the place of all rows with it; other rows stay, and
    equal rows are kept as often as they occur.  So merging the same records again changes
    nothing.  Records that break ``schema`` are set aside in the result's ``rejects``.

    The valid records are first staged in a table of their own, ``<name>_changes``, which holds
    those of the last merge.  The merged rows are written beside the old ones, and the table
    switches to them at the end: a merge that fails leaves it as it was.
    """
    if schema.column(key).nullable:
        raise ValueError(f"{key} may be NULL in {name}, so it can't tell which rows to replace")
    staged = tables.load(records, f"{name}_changes", mode="truncate", schema=schema, strict=False)
    changes = tables.read(f"{name}_changes").select(*schema.names)
    if not changes.isEmpty():
        stored = tables.read(name)
        others = stored.join(changes.select(key).distinct(), key, "left_anti")
        tables.replace_rows(others.select(*stored.columns).unionByName(changes), name)
    return staged

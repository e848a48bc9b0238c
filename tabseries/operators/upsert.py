"""Upsert rows by key in two steps: resolve the changes, then apply them.

Stored and incoming rows must have the same columns, and keys must be unique within each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tabseries.workspace import reuse

IS_UPDATE = "is_update"
STORED = "_stored"


def join_stored_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Left join the stored `columns` as the `STORED` struct and flag matches with `is_update`."""
    existing_df = stored.select(*key_cols, struct(*columns).alias(STORED))
    return incoming.join(existing_df, list(key_cols), "left").withColumn(
        IS_UPDATE, isnotnull(STORED)
    )


def resolve_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    keep: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to insert or update, with their final values and an `is_update` flag.

    On update, the `keep` columns retain their stored values, including nulls. With `version`
    columns, a stored row is updated only if its version is lower or contains a null, so stale
    and replayed records are ignored. Only key, `keep` and `version` columns of `stored` are read.
    """
    stored_row = col(STORED)
    joined = join_stored_rows(incoming, stored, key_cols, [*keep, *version])
    if version:
        should_upsert = struct(*version) > struct(
            *(stored_row[name].alias(name) for name in version)
        )
        for name in version:
            should_upsert |= stored_row[name].isNull()
        joined = joined.filter(should_upsert)
    preserved_cols = {
        name: when(stored_row.isNull(), col(name)).otherwise(stored_row[name])
        for name in keep
    }
    return joined.withColumns(preserved_cols).select(*incoming.columns, IS_UPDATE)


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    updated_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert `changes` into `stored`, overwriting matched rows in full, including with nulls.

    Stored rows are joined only to the changed keys, avoiding a shuffle if those are small enough
    to broadcast. Pass `updated_keys` to limit the join to keys that may exist in `stored`.
    """
    keys_df = reuse(
        (changes if updated_keys is None else updated_keys).select(*key_cols),
        "replaced-keys",
    )
    unchanged = stored.join(keys_df, list(key_cols), "left_anti")
    return unchanged.select(*stored.columns).union(changes.select(*stored.columns))

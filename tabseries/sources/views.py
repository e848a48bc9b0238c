"""SQL views over versioned Parquet tables.

Publishing creates a Spark catalog view over the table's live folders, including table and column
comments. The view is plain SQL, so any session sharing the metastore can read it, even without this
library. Views are read-only, and readers see a replacement as a single step.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabseries.sources import filesystem
from tabseries.sources.versioned import CORRECTION_VERSION, VersionedTable

LOCATION_PROPERTY = "tabseries.location"

_NAME = re.compile(r"\w+(\.\w+)?", re.ASCII)


def publish_view(table: VersionedTable, name: str) -> None:
    """Create the view `name` or `database.name`, and register it for `refresh_views`.

    Replaces an existing view with that name, but fails if the name belongs to a table.
    """
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"expected NAME or DATABASE.NAME of letters, digits and _, not {name!r}"
        )
    name = name if "." in name else f"{table.spark.catalog.currentDatabase()}.{name}"
    _replace_view(table, name)
    if not filesystem.exists(table.spark, marker_path := f"{table.path}/_views/{name}"):
        filesystem.write_text(table.spark, marker_path, "")


def refresh_views(table: VersionedTable) -> None:
    """Point the table's views at its latest version, skipping dropped or reassigned views."""
    spark = table.spark
    for name in filesystem.list_names(spark, f"{table.path}/_views"):
        if _NAME.fullmatch(name) and spark.catalog.tableExists(name):
            properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if properties.get(LOCATION_PROPERTY) == filesystem.qualify_path(
                spark, table.path
            ):
                _replace_view(table, name)


def query_tables(
    spark: SparkSession,
    tables: Mapping[str, VersionedTable],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query with the current version of each table in `tables` exposed as a CTE.

    No published views are required, and the catalog is not modified. `parameters` binds named
    parameter markers such as `:coin`.
    """
    ctes = ", ".join(
        f"{name} AS ({build_current_version_query(table)})"
        for name, table in tables.items()
    )
    return spark.sql(f"WITH {ctes} {wrap_as_subquery(query)}", dict(parameters or {}))


def wrap_as_subquery(sql: str) -> str:
    """Wrap SQL in parentheses so that non-query statements such as INSERT or DROP fail to parse."""
    return "(\n" + sql.strip().rstrip(";") + "\n)"


def build_current_version_query(table: VersionedTable) -> str:
    """Build the SQL equivalent of `table.read()` for the current version."""
    schema = StructType.fromDDL(table.layout.columns)
    key = ", ".join(table.layout.key)
    columns = ", ".join(schema.names)
    root = re.sub(
        r"[\\*?\[\]{},]", r"\\\g<0>", filesystem.qualify_path(table.spark, table.path)
    )

    def build_source(folders: Sequence[str]) -> str:
        pattern = f"{root}/{{{','.join(folders)}}}"
        return f"parquet.`{pattern.replace('`', '``')}`"

    clean_folders, base_folders, update_folders = table.folders_by_role()
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    empty_query = f"SELECT {', '.join(null_columns)} WHERE false"
    queries = [
        (
            f"SELECT {columns} FROM {build_source(clean_folders)}"
            if clean_folders
            else empty_query
        )
    ]
    if update_folders:
        latest_row = f"max_by(struct({columns}), {CORRECTION_VERSION}) AS newest"
        # Select keys from the GROUP BY so that key predicates are pushed down to the file scan.
        projection = (
            name if name in table.layout.key else f"newest.{name}"
            for name in schema.names
        )
        queries += [
            f"SELECT {columns} FROM {build_source(base_folders)} "
            f"ANTI JOIN {build_source(update_folders)} USING ({key})",
            f"SELECT {', '.join(projection)} "
            f"FROM (SELECT {key}, {latest_row} FROM {build_source(update_folders)} GROUP BY {key})",
        ]
    return " UNION ALL ".join(queries)


def _replace_view(table: VersionedTable, name: str) -> None:
    schema = StructType.fromDDL(table.layout.columns)
    columns = (
        f"{f.name} COMMENT {_quote_sql_string(f.metadata.get('comment', ''))}"
        for f in schema
    )
    location = _quote_sql_string(filesystem.qualify_path(table.spark, table.path))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({', '.join(columns)}) "
        f"COMMENT {_quote_sql_string(table.layout.comment)} "
        f"TBLPROPERTIES ('{LOCATION_PROPERTY}' = {location}) AS {build_current_version_query(table)}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

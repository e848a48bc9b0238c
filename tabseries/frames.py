"""Small helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame of parameters or fitted values, with size statistics for the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns matching a data type or base type, such as `NumericType`."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate_rows(
    df: DataFrame,
    label_col: str,
    row_aggs: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row per `row_aggs` entry in a single pass, with the entry's key in `label_col`.

    With `by`, the rows are produced per group. Otherwise they are returned even if `df` is empty.
    """
    structs = [
        struct(lit(key).alias(label_col), *alias_columns(aggs))
        for key, aggs in row_aggs.items()
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )

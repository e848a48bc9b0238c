"""Lossless CSV reading and writing.

The dialect is RFC 4180 with LF line endings. A null is an empty field and an empty string is `""`.
Spaces, commas, quotes and line breaks inside values are preserved.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tabseries.workspace import fits_broadcast_threshold

_DIALECT = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and any string equal to `nullValue` as null. The default is "",
# so a sentinel that never occurs in the data is needed to distinguish empty strings from nulls.
_SENTINEL_VALUE = uuid4().hex

# Multiline CSV files are not splittable, so file size determines read parallelism.
_ROWS_PER_FILE = 1_000_000
_SMALL_INPUT_ROWS_PER_FILE = 12_000


def write_csv(
    df: DataFrame, path: str, header: bool = True, split_by: str | None = None
) -> None:
    """Write CSV files to a new folder, optionally partitioned by `split_by`."""
    rows_per_file = (
        _SMALL_INPUT_ROWS_PER_FILE if fits_broadcast_threshold(df) else _ROWS_PER_FILE
    )
    writer = df.write.options(
        header=header, lineSep="\n", maxRecordsPerFile=rows_per_file, **_DIALECT
    )
    (writer.partitionBy(split_by) if split_by else writer).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files, mapping columns by position. A header must match the schema in order.

    Without `schema`, types are inferred in an extra pass. Values that cannot be parsed as their
    type become null. Multiline files are read by one task each; disable `multiline` to let Spark
    split large files. The line separator is auto-detected unless `line_end` is given.
    """
    reader = _build_reader(spark, header, multiline, line_end)
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.csv(path)


def read_csv_by_name(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files whose header contains a subset of the schema's columns, in any order."""
    header_cols = _build_reader(spark, True, False, line_end).csv(path).columns
    unknown_cols = [name for name in header_cols if name not in schema.names]
    if unknown_cols:
        raise ValueError(f"{path} has columns that are not declared: {unknown_cols}")
    return read_csv(
        spark,
        path,
        StructType([schema[name] for name in header_cols]),
        line_end=line_end,
    )


def through_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Write a DataFrame to CSV and read it back with the same schema."""
    write_csv(df, path, header)
    return read_csv(df.sparkSession, path, df.schema, header, line_end="\n")


def _build_reader(
    spark: SparkSession, header: bool, multiline: bool, line_end: str | None
) -> DataFrameReader:
    reader = spark.read.options(
        header=header,
        multiLine=multiline,
        enforceSchema=False,
        nullValue=_SENTINEL_VALUE,
        **_DIALECT,
    )
    return reader.option("lineSep", line_end) if line_end else reader

"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    skewness,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tabseries.frames import aggregate_rows, columns_of_type, literal_frame
from tabseries.functions.aggregates import null_count, varies
from tabseries.functions.numbers import is_plain_decimal
from tabseries.operators.frequencies import level_counts


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `data_type`, `present` and `missing` counts, and `missing_rank` per `column_name`."""
    dtypes = dict(df.dtypes)
    aggregates = {
        name: {"data_type": lit(dtypes[name]), **_null_count_aggregates(name)}
        for name in columns or df.columns
    }
    return _rank_by_missing(aggregate_rows(df, "column_name", aggregates))


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in each string column and infer its type as 'integer', 'float' or 'text'."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            **_null_count_aggregates(name),
            "numeric_values": count_if(is_plain_decimal(name)),
            "_with_point": count_if(col(name).contains(".")),
        }

    inferred_type = (
        when((col("present") == 0) | (col("numeric_values") < col("present")), "text")
        .when(col("_with_point") > 0, "float")
        .otherwise("integer")
    )
    profile = aggregate_rows(
        df, "column_name", {name: build_aggregates(name) for name in columns}
    )
    return _rank_by_missing(
        profile.withColumn("inferred_type", inferred_type).drop("_with_point")
    )


def _null_count_aggregates(name: str) -> dict[str, Column]:
    return {"present": count(name), "missing": null_count(name)}


def _rank_by_missing(profile: DataFrame) -> DataFrame:
    """Rank the profiled columns by descending null count, then by name."""
    entry = struct(-col("missing"), "column_name", struct("*").alias("row"))
    ordered = profile.agg(sort_array(collect_list(entry)).alias("entries"))
    ranked = ordered.select(posexplode("entries").alias("index", "entry"))
    return ranked.select("entry.row.*", (col("index") + 1).alias("missing_rank"))


def category_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the non-null, null and distinct counts and the mode of each categorical column.

    Ties for the mode resolve to the lowest level. Profiles all string columns by default.
    """
    columns = columns or columns_of_type(df, StringType)
    level, n = col("level"), col("n")
    profile = (
        level_counts(df, columns, keep_nulls=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(level.isNotNull(), n)).alias("non_null_count"),
            F.sum(when(level.isNull(), n)).alias("null_count"),
            count(level).alias("levels"),
            min_by(level, when(level.isNotNull(), struct(-n, level))).alias(
                "top_level"
            ),
            F.max(when(level.isNotNull(), n)).alias("top_count"),
        )
    )
    names_df = literal_frame(df.sparkSession, zip(columns), "column_name string")
    full_profile = names_df.join(profile, "column_name", "left")
    return full_profile.fillna(0, ["non_null_count", "null_count", "levels"])


def skewness_report(
    df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 1.0
) -> DataFrame:
    """Return population skewness per `feature` and whether a log transform is recommended."""
    aggregates = {
        name: {"skewness": when(varies(name), skewness(name))}
        for name in columns or columns_of_type(df, NumericType)
    }
    abs_skewness = F.abs("skewness")
    return aggregate_rows(df, "feature", aggregates).withColumns(
        {
            "abs_skewness": abs_skewness,
            "recommend_log_transform": coalesce(abs_skewness > threshold, lit(False)),
        }
    )

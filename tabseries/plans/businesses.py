"""Jobs on the oldest businesses by country, continent and category.

Most jobs use the main list only. Codes are joined by exact match, and rows are not deduplicated.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    zeroifnull,
)

from tabseries.concurrency import run_concurrently
from tabseries.frames import alias_columns
from tabseries.operators.joins import (
    lookup_join,
    right_join_with_indicator,
    filter_to_group_minimum,
)
from tabseries.operators.ordering import number_rows, sort_rows
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, reuse

MAIN_LIST = "main"


class BusinessTables(NamedTuple):
    """Businesses from all source lists, with the country and category lookup tables."""

    businesses: DataFrame
    countries: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> BusinessTables:
        codes = read_table(spark, data_dir, "business_codes")

        def build_lookup(kind: str, *extra_cols: str) -> DataFrame:
            columns = (
                col("code").alias(f"{kind}_code"),
                col("title").alias(kind),
                *extra_cols,
            )
            return codes.filter(col("kind") == kind).select(*columns)

        businesses = read_table(spark, data_dir, "businesses")
        return cls(
            businesses, build_lookup("country", "continent"), build_lookup("category")
        )

    @property
    def main_list(self) -> DataFrame:
        return self.businesses.filter(col("source_list") == MAIN_LIST).drop(
            "source_list"
        )

    def with_country(self, businesses: DataFrame) -> DataFrame:
        return lookup_join(businesses, self.countries, ["country_code"])

    def with_category(self, businesses: DataFrame) -> DataFrame:
        return lookup_join(businesses, self.categories, ["category_code"])


def business_age_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find the earliest founding year per continent and category, from three CSV exports.

    Side output: `oldest_first`, the businesses with their country, continent and category.
    """
    run_folder = RunFolder(spark, "business-age", output_dir)
    export_tasks = (
        partial(through_csv, table, run_folder.path(f"{name}.csv"))
        for name, table in BusinessTables.read(spark, data_dir)._asdict().items()
    )
    tables = BusinessTables(*run_concurrently(spark, *export_tasks))
    businesses = reuse(tables.main_list, "businesses")
    enriched = tables.with_country(tables.with_category(businesses)).select(
        "business", "year_founded", "country", "continent", "category"
    )
    run_folder.save(
        oldest_first=sort_rows(enriched, [asc_nulls_last("year_founded"), "business"])
    )
    stats_by_code = businesses.groupBy("country_code", "category_code").agg(
        F.min("year_founded").alias("oldest"), count("*").alias("rows")
    )
    return (
        tables.with_country(tables.with_category(stats_by_code))
        .filter(col("continent").isNotNull())
        .groupBy("continent", "category")
        .agg(
            F.min("oldest").alias("oldest_year"), F.sum("rows").alias("business_count")
        )
    )


def business_oldest_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the oldest businesses of each continent, including ties."""
    tables = BusinessTables.read(spark, data_dir)
    columns = ["continent", "country", "business", "year_founded"]
    enriched = tables.with_country(tables.main_list).select(*columns)
    return filter_to_group_minimum(enriched, ["continent"], "year_founded").select(
        *columns
    )


def business_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join businesses to countries, marking unmatched countries as 'right_only'."""
    tables = BusinessTables.read(spark, data_dir)
    return right_join_with_indicator(
        tables.main_list, tables.countries, ["country_code"]
    ).select(
        "country_code", "country", "continent", "business", "year_founded", "matched"
    )


def business_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries per continent missing from the main list and from all source lists."""
    tables = BusinessTables.read(spark, data_dir)
    coverage = tables.businesses.groupBy("country_code").agg(
        bool_or(col("source_list") == MAIN_LIST).alias("by_main_list")
    )
    in_main_list = col("by_main_list")
    return (
        tables.countries.join(coverage, "country_code", "left")
        .filter(col("continent").isNotNull() & ~in_main_list.eqNullSafe(True))
        .groupBy("continent")
        .agg(
            count("*").alias("missing_before"),
            count_if(in_main_list.isNull()).alias("count_missing"),
        )
    )


def business_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses and sum their founding years per category."""
    tables = BusinessTables.read(spark, data_dir)
    agg_exprs = {
        "records": count("*"),
        "named_businesses": count("business"),
        "founding_year_sum": zeroifnull(F.sum("year_founded")),
    }
    totals_by_code = tables.main_list.groupBy("category_code").agg(
        *alias_columns(agg_exprs)
    )
    # Re-aggregate after the join because several codes may share a category name.
    return (
        totals_by_code.join(tables.categories, "category_code")
        .groupBy("category")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def business_filter_expression(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "category_code = 'CAT4' AND year_founded < 1800",
) -> DataFrame:
    """Filter the categorised businesses by a Spark SQL condition; by default, inns before 1800."""
    tables = BusinessTables.read(spark, data_dir)
    filtered = tables.with_category(tables.main_list).filter(condition)
    return filtered.select("business", "year_founded", "country_code", "category")


def business_sorted_list(
    spark: SparkSession, data_dir: str, *, ends: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Add a row number, `place`, to the businesses from all source lists, oldest first.

    Side outputs: `head` and `tail`, the first and the last `ends` rows.
    """
    businesses = read_table(spark, data_dir, "businesses")
    sort_cols = [
        "year_founded",
        "business",
        "category_code",
        "country_code",
        "source_list",
    ]
    numbered, row_count = number_rows(
        businesses, list(map(asc_nulls_last, sort_cols)), "place"
    )
    ranked = numbered.select("place", *businesses.columns)
    row_number = col("place")
    RunFolder(spark, "business-list", output_dir).save(
        head=ranked.filter(row_number <= ends),
        tail=ranked.filter(row_number > row_count - ends),
    )
    return ranked


JOBS = (
    business_age_study,
    business_oldest_per_continent,
    business_country_coverage,
    business_coverage_gaps,
    business_category_totals,
    business_filter_expression,
    business_sorted_list,
)

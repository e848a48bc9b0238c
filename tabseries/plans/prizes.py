"""Analysis of a century of prize awards by winner, birth country and age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    grouping,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
    year,
)

from tabseries.frames import aggregate_rows
from tabseries.functions.aggregates import fraction_where
from tabseries.functions.dates import parse_iso_date
from tabseries.functions.numbers import floor_to_multiple
from tabseries.operators.frequencies import top_values
from tabseries.operators.joins import filter_by_group_size, with_group_aggregates
from tabseries.operators.smoothing import lowess
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, reuse


def with_award_features(awards: DataFrame) -> DataFrame:
    """Add the decade, female and US-born flags, and the age reached in the award year.

    A null sex or country yields a false flag, and an unparseable birth date yields a null age.
    """
    return awards.withColumns(
        {
            "decade": floor_to_multiple("award_year", 10),
            "is_female": col("sex").eqNullSafe("Female"),
            "is_usa_born": col("birth_country").eqNullSafe("United States of America"),
            "age": try_subtract("award_year", year(parse_iso_date("birth_date"))),
        }
    )


def decade_shares(awards: DataFrame) -> DataFrame:
    """Compute award count and female share by decade and category, and US-born share by decade."""
    stats_df = (
        awards.filter(col("decade").isNotNull())
        .groupBy("decade", "category")
        .agg(
            count("*").alias("awards"),
            fraction_where(col("is_female")).alias("female_share"),
            count_if("is_usa_born").alias("usa_born"),
        )
    )
    usa_share = F.sum("usa_born") / F.sum("awards")
    shares = with_group_aggregates(
        reuse(stats_df, "decades"), ["decade"], decade_usa_share=usa_share
    )
    return shares.filter(col("category").isNotNull()).drop("usa_born")


def _read_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prize_awards")


def prize_decade_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of women per decade and category, and of US-born winners per decade.

    Reads a CSV export. Side outputs: `awards` with decade, flags and age, and `awards_by_sex`,
    which includes a grand total row.
    """
    run = RunFolder(spark, "prize-decades", output_dir)
    csv_df = through_csv(_read_awards(spark, data_dir), run.path("prize_awards.csv"))
    awards = run.save_and_reload("awards", with_award_features(csv_df))
    awards_by_sex = awards.rollup("sex").agg(
        (grouping("sex") == 1).alias("is_total"), count("*").alias("awards")
    )
    run.save(awards_by_sex=awards_by_sex)
    return decade_shares(awards)


def prize_top_countries(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the birth countries with the most awards."""
    return top_values(_read_awards(spark, data_dir), "birth_country", top, "awards")


def prize_repeat_winners(
    spark: SparkSession, data_dir: str, *, at_least: int = 2
) -> DataFrame:
    """List all awards of winners who received `at_least` or more."""
    awards = _read_awards(spark, data_dir).select(
        "award_id", "full_name", "award_year", "category"
    )
    repeat_winners = filter_by_group_size(
        awards, ["full_name"], at_least, size="awards"
    )
    return repeat_winners.select(*awards.columns, "awards")


def prize_record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first female winner and the oldest and youngest winners."""
    award = struct("award_id", "full_name", "award_year", "category", "age")

    def build_min_by_agg(sort_col: Column) -> dict[str, Column]:
        sort_key = when(sort_col.isNotNull(), struct(sort_col, "award_id"))
        return {"award": min_by(award, sort_key)}

    agg_exprs = {
        "first_woman": build_min_by_agg(when(col("is_female"), col("award_year"))),
        "oldest": build_min_by_agg(-col("age").cast("long")),
        "youngest": build_min_by_agg(col("age")),
    }
    holders = aggregate_rows(
        with_award_features(_read_awards(spark, data_dir)), "record", agg_exprs
    )
    return holders.filter(col("award").isNotNull()).select("record", "award.*")


def prize_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust LOWESS trend of winner age by award year, overall and per category."""
    series = array(lit("all"), concat(lit("category:"), "category"))
    ages = with_award_features(_read_awards(spark, data_dir)).select(
        explode(series).alias("series"), "award_year", "age"
    )
    trend = lowess(ages, "award_year", "age", by=["series"])
    return trend.withColumnsRenamed({"n": "awards", "smoothed": "smoothed_age"})


JOBS = (
    prize_decade_study,
    prize_top_countries,
    prize_repeat_winners,
    prize_record_holders,
    prize_age_trend,
)

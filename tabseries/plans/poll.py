"""Category cleaning and distribution analysis for a long-running opinion poll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.types import StringType

from tabseries.frames import aggregate_rows, columns_of_type, alias_columns
from tabseries.functions.categories import (
    interval_label,
    keep_levels,
    level_index,
    recode,
)
from tabseries.functions.numbers import finite_or_null
from tabseries.ml.encoding import Vocabulary, label_encode
from tabseries.operators.frequencies import (
    level_counts,
    mosaic_shares,
    shares_by_period,
    with_share,
)
from tabseries.operators.profiling import category_profile
from tabseries.operators.quantiles import box_stats
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder

# Mappings that collapse raw answers into broader categories.
LABOR_STATUS_GROUPS = {
    "UNEMPL, LAID OFF": "UNEMPLOYED",
    "TEMP NOT WORKING": "UNEMPLOYED",
    "WORKING FULLTIME": "EMPLOYED",
    "WORKING PARTTIME": "EMPLOYED",
}
DEGREE_GROUPS = {
    "LT HIGH SCHOOL": "HIGH SCHOOL",
    "JUNIOR COLLEGE": "COLLEGE/UNIVERSITY",
    "BACHELOR": "COLLEGE/UNIVERSITY",
    "GRADUATE": "COLLEGE/UNIVERSITY",
}

# Ordinal scales. Any other answer, such as "doesn't know" or "not asked", is treated as missing.
DEGREES = ("HIGH SCHOOL", "COLLEGE/UNIVERSITY")
OPINIONS = ("TOO LITTLE", "ABOUT RIGHT", "TOO MUCH")
SPENDING_QUESTIONS = ("environment", "law_enforcement", "drugs")

# Year bins for each decade. Lower bounds are exclusive, so 1970 falls outside every bin.
DECADES = {
    "1970s": (1970, 1979),
    "1980s": (1979, 1989),
    "1990s": (1989, 1999),
    "2000s": (1999, 2009),
    "2010s": (2009, 2019),
}


def clean_levels() -> dict[str, Column]:
    """Return expressions for the cleaned categorical columns, keyed by output column name."""
    return {
        "labor_status_clean": recode("labor_status", LABOR_STATUS_GROUPS),
        "degree_clean": keep_levels(recode("degree", DEGREE_GROUPS), DEGREES),
        **{f"{name}_clean": keep_levels(name, OPINIONS) for name in SPENDING_QUESTIONS},
        "decade": interval_label("survey_year", DECADES),
    }


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_responses(spark, data_dir).withColumns(clean_levels())


def survey_recode_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recode a CSV export of the raw responses into collapsed and ordinal categories and decades.

    Side output: `levels`, the row count per cleaned level, including nulls.
    """
    run = RunFolder(spark, "poll-recode", output_dir)
    responses = through_csv(
        _read_responses(spark, data_dir), run.path("survey_responses.csv")
    )
    recode_exprs = clean_levels()
    cleaned_df = responses.select("response_id", *alias_columns(recode_exprs))
    run.save(levels=level_counts(cleaned_df, list(recode_exprs), keep_nulls=True))
    scales = {"degree": DEGREES, **dict.fromkeys(SPENDING_QUESTIONS, OPINIONS)}
    return cleaned_df.withColumns(
        {
            f"{name}_order": level_index(f"{name}_clean", scale)
            for name, scale in scales.items()
        }
    )


def survey_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column: non-null count, distinct count and mode."""
    return category_profile(_read_responses(spark, data_dir))


def survey_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted levels of every string column with their counts and shares."""
    responses = _read_responses(spark, data_dir)
    levels = Vocabulary.fit(responses, columns_of_type(responses, StringType)).levels
    shares = with_share(levels, by=["column_name"])
    return shares.select("column_name", "level", "level_index", "n", "share")


def survey_label_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("labor_status", "marital_status", "degree"),
) -> DataFrame:
    """Label-encode categorical columns in sorted order, treating null as a separate level."""
    responses = _read_responses(spark, data_dir).select("response_id", *columns)
    return label_encode(responses, columns).drop(*columns)


def survey_household_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean household size for each decade of the poll."""
    sizes = {
        name: when(col("decade") == name, finite_or_null("household_size"))
        for name in DECADES
    }
    agg_exprs = {
        decade: {"n": count(size), "mean_household_size": avg(size)}
        for decade, size in sizes.items()
    }
    return aggregate_rows(_read_cleaned(spark, data_dir), "decade", agg_exprs)


def survey_age_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of age for each collapsed labor status."""
    return box_stats(_read_cleaned(spark, data_dir), "age", ["labor_status_clean"])


def survey_opinion_mosaic(
    spark: SparkSession, data_dir: str, *, question: str = "law_enforcement"
) -> DataFrame:
    """Cross-tabulate education against a spending opinion, with the shares for a mosaic plot."""
    responses = _read_cleaned(spark, data_dir).withColumnRenamed(question, "opinion")
    shares = mosaic_shares(responses, {"degree_clean": DEGREES, "opinion": OPINIONS})
    return shares.withColumnsRenamed(
        {"marginal_share": "degree_share", "conditional_share": "opinion_share"}
    )


def survey_marital_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each marital status per survey year."""
    responses = _read_responses(spark, data_dir)
    return shares_by_period(responses, "survey_year", "marital_status", "proportion")


JOBS = (
    survey_recode_study,
    survey_category_profile,
    survey_level_shares,
    survey_label_encode,
    survey_household_by_decade,
    survey_age_box,
    survey_opinion_mosaic,
    survey_marital_shares,
)

"""Job input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabseries.sources import filesystem
from tabseries.sources.csv_files import read_csv

CSV_MULTILINE_CONFIG_KEY = "spark.tabseries.csv.multiLine"

SCHEMAS = {
    "coin_data": """
        id bigint, coin_id string, price_date date, price_usd decimal(20,8), raw_json string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "coin_snapshots": """
        snapshot_id bigint, file_name string, fetched_at timestamp_ntz, payload string""",
    "apps": """
        app string, category string, rating double, size_mb double, installs string, price string,
        app_type string""",
    "app_reviews": """
        app string, review string, sentiment string, sentiment_polarity double,
        sentiment_subjectivity double""",
    "pulls": "pid bigint, author string, opened_at string, export_name string",
    "pull_files": "pid bigint, file_path string",
    "prize_awards": """
        award_id bigint, award_year int, category string, full_name string, sex string,
        birth_date string, birth_country string, organization_country string""",
    "survey_responses": """
        response_id bigint, survey_year int, age double, household_size double,
        labor_status string, self_employed string, marital_status string, degree string,
        environment string, law_enforcement string, drugs string""",
    "credit_applications": """
        application_id bigint, gender string, age string, debt string, married string,
        bank_customer string, education string, ethnicity string, years_employed string,
        prior_default string, employed string, credit_score string, drivers_license string,
        citizen string, zip_code string, income string, approved string""",
    "soil_measures": """
        sample_id bigint, nitrogen double, phosphorus double, potassium double, ph double,
        crop string""",
    "businesses": """
        business string, year_founded int, category_code string, country_code string,
        source_list string""",
    "business_codes": "code string, kind string, title string, continent string",
}


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet` from `data_dir`, falling back to `NAME.csv` with a header.

    Either path may be a file or a folder. CSV is read in multiline mode by default, so each file
    is one task. If no values contain line breaks, set `CSV_MULTILINE_CONFIG_KEY` to false to let
    Spark split large files.
    """
    parquet_path = table_path(data_dir, name)
    csv_path = table_path(data_dir, name, "csv")
    if not filesystem.exists(spark, parquet_path) and filesystem.exists(
        spark, csv_path
    ):
        multiline = spark.conf.get(CSV_MULTILINE_CONFIG_KEY, "true").lower() != "false"
        return read_csv(spark, csv_path, SCHEMAS[name], multiline=multiline)
    return read_parquet(spark, parquet_path, name)

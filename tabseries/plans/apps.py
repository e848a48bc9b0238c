"""App store jobs on crawled listings and reviews: catalog, ratings, prices, installs, sentiment.

A listing is a distinct row of the crawl. Listings that only share a name are not duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from tabseries.concurrency import run_concurrently
from tabseries.functions.aggregates import fraction_where
from tabseries.functions.numbers import parse_formatted_amount, finite_or_null
from tabseries.operators.frequencies import (
    histogram,
    value_counts,
    with_marginal_totals,
    with_share,
)
from tabseries.operators.joins import lookup_join, filter_by_group_size
from tabseries.operators.ordering import sample_rows
from tabseries.operators.profiling import null_profile
from tabseries.operators.quantiles import approximate_quartiles, box_stats
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, materialize, reuse

# The categories whose prices are compared.
POPULAR_CATEGORIES = (
    "GAME",
    "FAMILY",
    "PHOTOGRAPHY",
    "MEDICAL",
    "TOOLS",
    "FINANCE",
    "LIFESTYLE",
    "BUSINESS",
)
HIGH_PRICE = 100
JUNK_PRICE = 200
SENTIMENTS = ("Positive", "Neutral", "Negative")


def catalog(raw_apps: DataFrame) -> DataFrame:
    """Deduplicate listings, parse installs and price, and set invalid numeric values to null."""
    return raw_apps.distinct().withColumns(
        {
            "rating": finite_or_null("rating"),
            "size_mb": finite_or_null("size_mb"),
            "installs": parse_formatted_amount("installs"),
            "price": parse_formatted_amount("price"),
        }
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(read_table(spark, data_dir, "apps"))


def polarity_by_app_type(raw_apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute box plot statistics of review polarity, counting a review once per app listing.

    Listings are aggregated into a weight per app and type to avoid join fan-out.
    """
    listing_counts = value_counts(raw_apps.distinct(), ["app", "app_type"], "listings")
    valid_reviews = reviews.filter((col("review") != "") & (col("sentiment") != ""))
    polarities = valid_reviews.select("app", "sentiment_polarity")
    joined = lookup_join(polarities, listing_counts, ["app"], compute_once=True)
    return box_stats(joined, "sentiment_polarity", ["app_type"], weight="listings")


def listings_with_reviews(
    listings: DataFrame, reviews: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Return reviewed listings with their review counts and mean polarity.

    Only reviews with text and sentiment count. They are pre-aggregated by app name to avoid
    join fan-out on shared names. With `nulls_match`, the join on app name is null-safe.
    """
    sentiment = col("sentiment")
    review_stats = (
        reviews.filter((col("review") != "") & (sentiment != ""))
        .groupBy("app")
        .agg(
            count("*").alias("reviews"),
            *(
                count_if(sentiment == label).alias(label.lower())
                for label in SENTIMENTS
            ),
            avg(finite_or_null("sentiment_polarity")).alias("mean_polarity"),
        )
    )
    return lookup_join(
        listings, review_stats, ["app"], compute_once=True, nulls_match=nulls_match
    )


def app_catalog_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a deduplicated, typed catalog from a CSV export of the raw crawl.

    Side outputs: `headline` (listing count and mean rating), `columns` (null profile) and
    `categories` (listings per category).
    """
    run_folder = RunFolder(spark, "app-catalog", output_dir)
    raw_apps = through_csv(
        read_table(spark, data_dir, "apps"), run_folder.path("apps.csv")
    )
    listings = materialize(catalog(raw_apps), "catalog")
    run_folder.save(
        headline=listings.agg(
            count("*").alias("listings"), avg("rating").alias("mean_rating")
        ),
        columns=null_profile(listings),
        categories=value_counts(listings, ["category"], "listings"),
    )
    return listings


def app_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of listings and its percentage with at least 1M installs."""
    category_stats = (
        _read_catalog(spark, data_dir)
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("listings"),
            count_distinct("app").alias("distinct_apps"),
            (100 * fraction_where(col("installs") >= 1_000_000)).alias("pct_million"),
        )
    )
    return with_share(category_stats, "listings").select(
        "category", "listings", "distinct_apps", "share", "pct_million"
    )


def app_rating_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 16
) -> DataFrame:
    """Compute the histogram of app ratings, with the overall mean."""
    return (
        histogram(_read_catalog(spark, data_dir), ["rating"], bins)
        .drop("measure")
        .withColumnsRenamed({"n": "listings", "mean": "mean_rating"})
    )


def app_rating_grids(
    spark: SparkSession, data_dir: str, *, large_category: int = 250
) -> DataFrame:
    """Compute 2D histograms of rating by size in large categories and by price for paid apps.

    Each cell spans 0.5 stars by 5 MB or $5 and includes both marginal totals.
    """
    paid_price = when(col("app_type") == "Paid", col("price"))
    binned = (
        _read_catalog(spark, data_dir)
        .dropna(subset=["rating", "size_mb"])
        .groupBy(
            "category",
            floor(col("size_mb") / 5).alias("size"),
            floor(paid_price / 5).alias("price"),
            floor(2 * col("rating")).alias("rating_bin"),
        )
        .agg(count("*").alias("listings"))
    )
    binned = reuse(binned, "rating-bins")

    def select_plot_bins(df: DataFrame, x_col: str) -> DataFrame:
        x_bin = col(x_col).alias("x_bin")
        return df.select(
            lit(x_col).alias("plot"), x_bin, "rating_bin", "listings"
        ).dropna()

    filtered_bins = filter_by_group_size(
        binned, ["category"], large_category, weight="listings"
    )
    cell_counts = (
        select_plot_bins(filtered_bins, "size")
        .union(select_plot_bins(binned, "price"))
        .groupBy("plot", "x_bin", "rating_bin")
        .agg(F.sum("listings").alias("listings"))
    )
    margin_keys = {"x_total": ["plot", "x_bin"], "rating_total": ["plot", "rating_bin"]}
    return with_marginal_totals(cell_counts, "listings", margin_keys)


def app_price_spread(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] = POPULAR_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count listings per price point in popular categories, labelled regular, high or junk.

    Side output: `junk_listings`, the listings of any category priced above `JUNK_PRICE`.
    """
    listings = _read_catalog(spark, data_dir)
    price = col("price")
    junk_listings = listings.filter(price > JUNK_PRICE).select(
        "category", "app", "price"
    )
    RunFolder(spark, "price-spread", output_dir).save(junk_listings=junk_listings)
    band = (
        when(price > JUNK_PRICE, "junk")
        .when(price >= HIGH_PRICE, "high")
        .otherwise("regular")
    )
    filtered = listings.filter(col("category").isin(*categories))
    return value_counts(filtered, ["category", "price"], "listings").withColumn(
        "band", band
    )


def app_installs_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of installs for paid and free apps."""
    listings = _read_catalog(spark, data_dir).filter(
        col("app_type").isin("Paid", "Free")
    )
    return box_stats(listings, "installs", ["app_type"])


def app_random_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly sample raw listings for inspection; deterministic for a given seed."""
    return sample_rows(read_table(spark, data_dir, "apps"), size, seed)


def app_review_sentiment(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare the review sentiment of free and paid apps, from CSV exports of both tables."""
    run_folder = RunFolder(spark, "review-sentiment", output_dir)
    export_tasks = (
        partial(
            through_csv,
            read_table(spark, data_dir, name),
            run_folder.path(f"{name}.csv"),
        )
        for name in ("apps", "app_reviews")
    )
    return polarity_by_app_type(*run_concurrently(spark, *export_tasks))


def app_listing_reviews(
    spark: SparkSession, data_dir: str, *, nulls_match: bool = True
) -> DataFrame:
    """Join review counts and mean polarity to reviewed listings; null names match by default."""
    reviews = read_table(spark, data_dir, "app_reviews")
    return listings_with_reviews(_read_catalog(spark, data_dir), reviews, nulls_match)


def review_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of review polarity for every app in a single pass."""
    reviews = read_table(spark, data_dir, "app_reviews")
    return approximate_quartiles(reviews, "sentiment_polarity", ["app"])


JOBS = (
    app_catalog_study,
    app_category_summary,
    app_rating_histogram,
    app_rating_grids,
    app_price_spread,
    app_installs_box,
    app_random_sample,
    app_review_sentiment,
    app_listing_reviews,
    review_quartiles_approx,
)

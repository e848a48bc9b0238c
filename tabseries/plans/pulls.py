"""Pull request analytics: project activity, contributors and top authors per file.

A change is a pull request row joined to a file row on `pid`. Exports overlap and contain duplicate
rows, so all counts pre-aggregate pull request rows by `pid` and use the row count as a weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    isnull,
    month,
    size,
)

from tabseries.concurrency import run_concurrently
from tabseries.frames import ColumnOrName, union_by_name
from tabseries.functions.aggregates import estimate_distinct_count
from tabseries.functions.dates import parse_utc_timestamp
from tabseries.operators.frequencies import histogram, pivot_table, value_counts
from tabseries.operators.joins import balanced_join, lookup_join
from tabseries.operators.ordering import top_per_group
from tabseries.operators.partners import top_cooccurrences
from tabseries.sources import filesystem
from tabseries.sources.csv_files import read_csv_by_name, through_csv, write_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, reuse

OPENED = "opened_utc"


def with_utc_time(pulls: DataFrame) -> DataFrame:
    """Add `opened_utc`, which is null where `opened_at` cannot be parsed."""
    return pulls.withColumn(OPENED, parse_utc_timestamp("opened_at"))


def changes(
    pulls: DataFrame, files: DataFrame, by: Sequence[ColumnOrName]
) -> DataFrame:
    """Join file rows to their pull request's `by` values, with `changes` as the row weight."""
    return lookup_join(files, _count_rows_per_pull(pulls, by), ["pid"])


def change_history(timestamped_pulls: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per change, with `pid`, `author`, `opened_utc` and `file_path`."""
    return balanced_join(
        timestamped_pulls.select("pid", "author", OPENED), files, ["pid"]
    )


def aggregate_activity(
    pulls: DataFrame, files: DataFrame, by: Sequence[ColumnOrName]
) -> DataFrame:
    """Count `file_changes`, and `pull_requests` with at least one file, for each `by` group."""
    pull_counts = _count_rows_per_pull(pulls, by)
    group_cols = [
        name for name in pull_counts.columns if name not in ("pid", "changes")
    ]
    return (
        lookup_join(
            pull_counts,
            value_counts(files, ["pid"], "files"),
            ["pid"],
            key_source=pulls,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(col("changes") * col("files")).alias("file_changes"),
            count("*").alias("pull_requests"),
        )
    )


def _count_rows_per_pull(pulls: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    return pulls.groupBy("pid", *by).agg(count("*").alias("changes"))


def _latest_opened_per_pull(timestamped_pulls: DataFrame) -> DataFrame:
    return timestamped_pulls.groupBy("pid").agg(F.max(OPENED).alias(OPENED))


def _read_timestamped_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_utc_time(read_table(spark, data_dir, "pulls")).dropna(subset=[OPENED])


def _read_pulls_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pulls").filter(col("author").isNotNull())


def _read_pull_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pull_files").filter(
        col("file_path").isNotNull()
    )


def _round_trip_csv_exports(pulls: DataFrame, path: str) -> DataFrame:
    """Write CSV partitioned by export, then read each partition back and union by column name."""
    spark = pulls.sparkSession
    empty_df = pulls.drop("export_name").limit(0)
    write_csv(pulls, path, split_by="export_name")
    export_readers = (
        partial(
            read_csv_by_name, spark, f"{path}/{name}", empty_df.schema, line_end="\n"
        )
        for name in filesystem.list_names(spark, path)
        if name.startswith("export_name=")
    )
    return union_by_name([empty_df, *run_concurrently(spark, *export_readers)])


def pull_activity_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Combine the CSV exports into one change history and aggregate activity by UTC month.

    Side outputs: `change_history`, all `requests` with their UTC timestamps, and
    `unreadable_times` with the rows rejected for unparseable timestamps.
    """
    run = RunFolder(spark, "pull-activity", output_dir)
    pulls, files = run_concurrently(
        spark,
        partial(
            _round_trip_csv_exports,
            read_table(spark, data_dir, "pulls"),
            run.path("pulls.csv"),
        ),
        partial(
            through_csv,
            read_table(spark, data_dir, "pull_files"),
            run.path("pull_files.csv"),
        ),
    )
    pulls = reuse(with_utc_time(pulls), "pulls")
    files = reuse(files, "pull-files")
    timestamped_pulls = pulls.dropna(subset=[OPENED])
    run.save(
        change_history=change_history(timestamped_pulls, files),
        requests=timestamped_pulls,
        unreadable_times=pulls.filter(isnull(OPENED)).drop(OPENED),
    )
    return aggregate_activity(
        timestamped_pulls,
        files,
        [F.year(OPENED).alias("year"), month(OPENED).alias("month")],
    )


def pull_author_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute histograms of file changes and pull requests per author."""
    files = read_table(spark, data_dir, "pull_files")
    author_activity = aggregate_activity(
        _read_pulls_with_author(spark, data_dir), files, ["author"]
    )
    bin_counts = histogram(author_activity, ["file_changes", "pull_requests"], bins)
    return bin_counts.drop("mean").withColumnRenamed("n", "authors")


def pull_latest_files(
    spark: SparkSession, data_dir: str, *, requests: int = 10
) -> DataFrame:
    """Return the files changed by the latest pull requests, with a pull request count per file."""
    opened_times = _latest_opened_per_pull(_read_timestamped_pulls(spark, data_dir))
    latest_pulls = opened_times.orderBy(desc(OPENED), desc("pid")).limit(requests)
    return (
        _read_pull_files(spark, data_dir)
        .join(broadcast(latest_pulls), "pid", "semi")
        .groupBy("file_path")
        .agg(size(collect_set("pid")).alias("pull_requests"))
    )


def pull_file_experts(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return the top authors of each file, ranked by change count."""
    files = read_table(spark, data_dir, "pull_files")
    pulls = read_table(spark, data_dir, "pulls")
    top_authors = top_cooccurrences(
        files, pulls, link="pid", item="file_path", partner="author", k=top
    )
    return top_authors.withColumnRenamed("n", "changes")


def pull_file_recent_authors(
    spark: SparkSession, data_dir: str, *, requests: int = 10
) -> DataFrame:
    """Return the authors of each file's most recent pull requests."""
    timestamped_pulls = _read_timestamped_pulls(spark, data_dir)
    files = _read_pull_files(spark, data_dir)
    file_pulls = lookup_join(
        files, _latest_opened_per_pull(timestamped_pulls), ["pid"]
    ).distinct()
    recent_pulls = top_per_group(
        file_pulls, ["file_path"], [desc(OPENED), desc("pid")], requests
    )
    authors = timestamped_pulls.select("pid", "author").dropna().distinct()
    return (
        lookup_join(recent_pulls, authors, ["pid"], key_source=files)
        .groupBy("file_path", "author")
        .agg(count("*").cast("int").alias("recent_requests"))
    )


def pull_author_year_pivot(
    spark: SparkSession, data_dir: str, *, first_year: int = 2011, last_year: int = 2018
) -> DataFrame:
    """Count each author's pull requests, pivoted by UTC year."""
    distinct_pulls = (
        with_utc_time(_read_pulls_with_author(spark, data_dir))
        .select("author", F.year(OPENED).alias("year"), "pid")
        .filter(col("year").isin(*range(first_year, last_year + 1)))
        .distinct()
    )
    pivot_cols = {f"y{year}": year for year in range(first_year, last_year + 1)}
    return pivot_table(distinct_pulls, ["author"], "year", pivot_cols)


def pull_file_author_years(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "tidybot-vz",
    second: str = "orlo-quennix",
) -> DataFrame:
    """Count two authors' changes per file and year, pivoted by author."""
    author_pulls = _read_timestamped_pulls(spark, data_dir).filter(
        col("author").isin(first, second)
    )
    group_cols = ["author", F.year(OPENED).alias("year")]
    pivot_cols = {"first_author_changes": first, "second_author_changes": second}
    file_changes = changes(author_pulls, _read_pull_files(spark, data_dir), group_cols)
    return pivot_table(
        file_changes, ["file_path", "year"], "author", pivot_cols, value="changes"
    )


def pull_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and file counts per year using HyperLogLog sketches."""
    timestamped_pulls = _read_timestamped_pulls(spark, data_dir).withColumn(
        "year", F.year(OPENED)
    )
    files = read_table(spark, data_dir, "pull_files")
    # Sketch each side separately to avoid join fan-out between a pull request's authors and files.
    file_counts = (
        changes(timestamped_pulls, files, ["year"])
        .groupBy("year")
        .agg(
            F.sum("changes").alias("file_changes"),
            estimate_distinct_count("file_path").alias("approx_files"),
        )
    )
    author_counts = (
        lookup_join(
            timestamped_pulls, files.select("pid").distinct(), ["pid"], "left_semi"
        )
        .groupBy("year")
        .agg(estimate_distinct_count("author").alias("approx_authors"))
    )
    return file_counts.join(author_counts, "year").select(
        "year", "file_changes", "approx_authors", "approx_files"
    )


JOBS = (
    pull_activity_study,
    pull_author_histogram,
    pull_latest_files,
    pull_file_experts,
    pull_file_recent_authors,
    pull_author_year_pivot,
    pull_file_author_years,
    pull_distinct_counts_approx,
)

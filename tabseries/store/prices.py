"""The price store: daily prices, monthly aggregates and quarantined snapshots.

Every load is idempotent. Conflict resolution and audit timestamps depend on the data, never on
wall-clock time, so a load interrupted at any point can be completed by repeating the same call.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    struct,
    timestamp_add,
    when,
    year,
)

from tabseries.concurrency import run_concurrently
from tabseries.frames import literal_frame, alias_columns
from tabseries.functions.dates import DateLike, parse_date, parse_date_range
from tabseries.operators.constraints import require_no_violations, count_violations
from tabseries.operators.joins import lookup_join
from tabseries.operators.series import build_date_grid
from tabseries.operators.upsert import IS_UPDATE, STORED, upsert, join_stored_rows
from tabseries.sources import filesystem, versioned
from tabseries.sources.listing import MAX_FILE_BYTES
from tabseries.sources.snapshots import (
    DAY_KEY,
    PRICE_TYPE,
    read_snapshot_files,
    get_rejected_snapshots,
    extract_price,
    filter_valid_snapshots,
    filter_valid_file_names,
    get_latest_snapshots,
    with_rejection_reason,
)
from tabseries.sources.versioned import VersionedTable, WriteKind
from tabseries.sources.views import publish_view, query_tables, refresh_views
from tabseries.store.layouts import DAILY, MONTHLY, QUARANTINE
from tabseries.workspace import materialize

DAILY_NAME = "coin_daily"
MONTHLY_NAME = "coin_monthly"
MONTH_KEY = ["coin_id", "year", "month"]
MONTHLY_AGGREGATE_COLUMNS = ["max_price", "min_price", "avg_price", "num_records"]

Write = tuple[DataFrame, WriteKind]


class PriceStore:
    """Manages the `daily`, `monthly` and `quarantine` tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.daily = VersionedTable(spark, f"{root}/daily", DAILY)
        self.monthly = VersionedTable(spark, f"{root}/monthly", MONTHLY)
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", QUARANTINE)

    @property
    def progress_path(self) -> str:
        """The streaming checkpoint location, which changes with every bootstrap."""
        restore_markers = filesystem.list_names(self.spark, f"{self.root}/_restores")
        return f"{self.root}/_progress/{len(restore_markers)}"

    def bootstrap(self, history: DataFrame) -> None:
        """Rebuild both price tables from historical daily rows, replacing any existing data.

        Raises `ConstraintError` without changing anything if a key is null or duplicated.
        """
        require_no_violations(
            count_violations(
                history, ["id", *DAY_KEY, "raw_json"], unique=[["id"], DAY_KEY]
            )
        )
        filesystem.write_text(self.spark, f"{self.root}/_restores/{uuid4().hex}", "")
        daily = history_to_daily_rows(history)
        self._write(
            daily=(daily, "full"), monthly=(aggregate_monthly_prices(daily), "full")
        )
        self._refresh_names()

    def ingest(self, snapshots: DataFrame) -> DataFrame:
        """Upsert the latest valid snapshot per coin and day, and quarantine invalid snapshots.

        A snapshot replaces a bootstrapped row regardless of timestamps, but never a newer snapshot.
        Returns the coin-months that were refreshed.
        """

        def upsert_valid() -> DataFrame:
            existing = self.daily.read(
                self.daily.partitions_of(filter_valid_file_names(snapshots))
            )
            return self._apply(
                _compute_daily_upserts(
                    existing, snapshots_to_daily_rows(filter_valid_snapshots(snapshots))
                )
            )

        def quarantine_invalid() -> None:
            self.quarantine.append_new(get_rejected_snapshots(snapshots), "snapshot_id")

        changes, _ = run_concurrently(self.spark, upsert_valid, quarantine_invalid)
        return _get_distinct_coin_months(changes)

    def load_folder(
        self, folder: str, max_file_bytes: int = MAX_FILE_BYTES
    ) -> DataFrame:
        """Load all files in a download folder and return each file's status; see `load_files`."""
        results = self.load_files(
            read_snapshot_files(self.spark, folder, max_file_bytes)
        )
        return results.select(
            "file_name", "size_bytes", "status", *DAY_KEY, "price_usd"
        )

    def load_files(self, files: DataFrame) -> DataFrame:
        """Ingest materialized `files_to_snapshots` output and return each file with a `status`.

        The status is the rejection reason for a quarantined file; 'superseded' if the store has a
        newer snapshot; 'updated' if its day was bootstrapped or had an earlier snapshot; otherwise
        'inserted'. Only the last two have a `coin_id`, a `price_date` and the currently stored
        `price_usd`. Reloading the same files returns the same result.
        """
        self.ingest(
            files.select("snapshot_id", "file_name", "fetched_at", "payload", "problem")
        )
        is_insert = isnull("id") & (col("created_at") == col("updated_at"))
        upsert_status = when(is_insert, "inserted").otherwise("updated").alias("status")
        stored = self.daily.read(
            self.daily.partitions_of(filter_valid_file_names(files))
        )
        loaded = stored.select("snapshot_id", *DAY_KEY, "price_usd", upsert_status)
        status = coalesce("reason", "status", lit("superseded"))
        results = (
            with_rejection_reason(files)
            .drop(*DAY_KEY, "payload")
            .join(loaded, "snapshot_id", "left")
        )
        return results.withColumn("status", status).drop("reason", "problem")

    def with_month_records(self, daily: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Add `month_records`, the number of days with a price in each row's coin-month.

        Only the month partitions referenced by `snapshots` are read.
        """
        monthly = self.monthly.read(
            self.daily.partitions_of(filter_valid_file_names(snapshots))
        )
        counts = monthly.select(*MONTH_KEY, col("num_records").alias("month_records"))
        with_month_key = daily.withColumns(_year_month_columns())
        with_counts = lookup_join(
            with_month_key, counts, MONTH_KEY, "left", compute_once=True
        )
        return with_counts.drop("year", "month")

    def backfill(
        self,
        snapshots: DataFrame,
        coins: DataFrame | Sequence[str],
        start: DateLike,
        end: DateLike,
    ) -> DataFrame:
        """Load the missing days in a date range without overwriting existing rows.

        Returns every coin and day with its `price_usd` and `status`: 'skipped' if it already
        existed, 'loaded', or 'failed' if there is no valid snapshot for it.
        """
        start, end = parse_date_range(start, end)
        if not isinstance(coins, DataFrame):
            coins = literal_frame(self.spark, zip(coins), "coin_id string")
        coins = coins.select("coin_id").distinct()
        existing = self.days(start=start, end=end)
        incoming = snapshots_to_daily_rows(
            filter_daily_prices(filter_valid_snapshots(snapshots), start=start, end=end)
        )
        missing = incoming.join(coins, "coin_id", "semi").join(
            existing, DAY_KEY, "anti"
        )
        loaded = self._apply(
            materialize(missing.withColumn(IS_UPDATE, lit(False)), "changes")
        )

        def with_status(df: DataFrame, status: str) -> DataFrame:
            return df.select(*DAY_KEY, lit(status).alias("status"), "price_usd")

        results = with_status(existing, "skipped").union(with_status(loaded, "loaded"))
        requested = build_date_grid(coins, "price_date", start, end)
        return requested.join(results, DAY_KEY, "left").fillna({"status": "failed"})

    def days(
        self,
        coins: Sequence[str] | None = None,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        """Read daily rows, optionally filtered by coin and inclusive date range.

        Prunes month partitions outside the range and skips Parquet pages without the given coins.
        """
        lower_bound = parse_date(start).replace(day=1).isoformat() if start else ""
        upper_bound = parse_date(end).isoformat() if end else "9999-12-31"
        partitions = [
            month
            for month in self.daily.partitions()
            if lower_bound <= month <= upper_bound
        ]
        return filter_daily_prices(self.daily.read(partitions), coins, start, end)

    def months(
        self, coins: Sequence[str] | None = None, period: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read monthly rows, optionally filtered by coin and a (year, month) `period`."""
        monthly = self.monthly.read(
            ["{:04d}-{:02d}-01".format(*period)] if period else None
        )
        return monthly if coins is None else monthly.filter(col("coin_id").isin(*coins))

    def months_named_by(self, snapshots: DataFrame) -> DataFrame:
        """Return the monthly rows referenced by valid snapshots, including superseded snapshots."""
        monthly = self.monthly.read(
            self.daily.partitions_of(filter_valid_file_names(snapshots))
        )
        return monthly.join(
            _get_distinct_coin_months(filter_valid_snapshots(snapshots)),
            MONTH_KEY,
            "semi",
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition with more than `max_folders` folders, then refresh the views."""
        for table in (self.daily, self.monthly, self.quarantine):
            table.compact(max_folders)
        self._refresh_names()

    def publish(
        self, daily_name: str = DAILY_NAME, monthly_name: str = MONTHLY_NAME
    ) -> None:
        """Publish both price tables as Spark catalog views, including their comments.

        Names may be database-qualified. Later loads that use the same catalog refresh the views.
        """
        self._require_tables()
        publish_view(self.daily, daily_name)
        publish_view(self.monthly, monthly_name)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a read-only SQL query against `coin_daily` and `coin_monthly`, in any session.

        The store need not be published. `parameters` binds named parameter markers such as `:coin`.
        """
        self._require_tables()
        tables = {DAILY_NAME: self.daily, MONTHLY_NAME: self.monthly}
        return query_tables(self.spark, tables, query, parameters)

    def _require_tables(self) -> None:
        if not self.daily.exists():
            raise FileNotFoundError(f"there is no price store in {self.root}")

    def _refresh_names(self) -> None:
        refresh_views(self.monthly)
        refresh_views(self.daily)

    def _apply(self, changes: DataFrame) -> DataFrame:
        """Upsert daily rows, which must be cheap to read, and refresh their monthly aggregates.

        Only the affected rows and coin-months are written, and other partitions are not read.
        """
        partitions = self.daily.partitions_of(changes)
        updates = changes.filter(IS_UPDATE)
        if partitions:
            existing = self.daily.read(partitions).withColumns(_year_month_columns())
            affected_rows = existing.join(
                _get_distinct_coin_months(changes), MONTH_KEY, "semi"
            ).drop("year", "month")
            aggregates = aggregate_monthly_prices(
                upsert(affected_rows, changes, DAY_KEY, updates)
            )
            monthly_changes = _compute_monthly_upserts(
                self.monthly.read(partitions), aggregates
            )
            self._write(daily=(changes, "upsert"), monthly=(monthly_changes, "upsert"))
        # Compact even without changes, as an earlier run may have failed just before this step.
        self.compact(versioned.MAX_FOLDERS_PER_PARTITION)
        return changes

    def _write(self, daily: Write, monthly: Write) -> None:
        staged_daily, staged_monthly = run_concurrently(
            self.spark,
            partial(self.daily.stage, *daily),
            partial(self.monthly.stage, *monthly),
        )
        # Commit the daily table last, as it records what has been loaded. After a failure between
        # the commits, the next run redoes the load instead of leaving the tables inconsistent.
        self.monthly.commit(staged_monthly)
        self.daily.commit(staged_daily)


def filter_daily_prices(
    daily: DataFrame,
    coins: Sequence[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Filter rows by coin and inclusive date range. Each filter is optional."""
    if coins is not None:
        daily = daily.filter(col("coin_id").isin(*coins))
    if start is not None:
        daily = daily.filter(col("price_date") >= parse_date(start))
    if end is not None:
        daily = daily.filter(col("price_date") <= parse_date(end))
    return daily


def history_to_daily_rows(history: DataFrame) -> DataFrame:
    """Convert history to daily rows with a null `snapshot_id`, so any snapshot can replace them."""
    return history.withColumn("snapshot_id", lit(None).cast("long"))


def snapshots_to_daily_rows(valid_snapshots: DataFrame) -> DataFrame:
    """Convert the latest valid snapshot per coin and day to a daily row."""
    return get_latest_snapshots(valid_snapshots).select(
        lit(None).cast("long").alias("id"),
        *DAY_KEY,
        extract_price("payload").alias("price_usd"),
        col("payload").alias("raw_json"),
        col("first_fetched_at").alias("created_at"),
        col("fetched_at").alias("updated_at"),
        "snapshot_id",
    )


def aggregate_monthly_prices(daily: DataFrame) -> DataFrame:
    """Aggregate by coin and month. Months with only null prices are kept, with a count of zero."""
    loaded_at = when(col("snapshot_id").isNotNull(), col("updated_at"))
    return daily.groupBy("coin_id", *alias_columns(_year_month_columns())).agg(
        F.max("price_usd").alias("max_price"),
        F.min("price_usd").alias("min_price"),
        avg("price_usd").cast(PRICE_TYPE).alias("avg_price"),
        count("price_usd").cast("int").alias("num_records"),
        F.min("created_at").alias("created_at"),
        coalesce(F.max(loaded_at), F.max("updated_at")).alias("updated_at"),
    )


def _compute_daily_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute and materialize the daily rows to insert or update.

    For rows created from snapshots, `created_at` is the earliest fetch time. A late-arriving
    snapshot that is too old to update the values can therefore still backdate `created_at`. Stored
    payloads are read only in that case.
    """
    existing_row = col(STORED)
    version_columns = ("updated_at", "snapshot_id")
    is_newer = struct(*version_columns) > struct(
        *(existing_row[name].alias(name) for name in version_columns)
    )
    min_created_at = least("created_at", existing_row["created_at"])
    merge_columns = {
        "wins": existing_row["snapshot_id"].isNull() | is_newer,
        "id": existing_row["id"],
        "created_at": when(existing_row["id"].isNull(), min_created_at).otherwise(
            existing_row["created_at"]
        ),
    }
    joined = join_stored_rows(
        incoming, existing, DAY_KEY, ["id", "created_at", *version_columns]
    )
    is_changed = col("wins") | (col("created_at") < existing_row["created_at"])
    changes = materialize(
        joined.withColumns(merge_columns).filter(is_changed).drop(STORED), "changes"
    )
    upserts = changes.filter("wins").drop("wins")
    late_arrivals = changes.filter(~col("wins"))
    if late_arrivals.isEmpty():
        return upserts
    created_at_updates = late_arrivals.select(*DAY_KEY, "created_at", IS_UPDATE)
    backdated = lookup_join(existing.drop("created_at"), created_at_updates, DAY_KEY)
    return upserts.unionByName(materialize(backdated, "backdated"))


def _compute_monthly_upserts(existing: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Compute the monthly rows to upsert, with their audit timestamps.

    `updated_at` is the latest fetch time. If a late-arriving snapshot changes the aggregates, it
    advances by one microsecond instead, so readers can detect the change. A replay leaves both the
    aggregates and the timestamp unchanged.
    """
    existing_row = col(STORED)
    is_unchanged = least(
        *(
            col(name).eqNullSafe(existing_row[name])
            for name in MONTHLY_AGGREGATE_COLUMNS
        )
    )
    min_updated_at = timestamp_add(
        "microsecond", (~is_unchanged).cast("int"), existing_row["updated_at"]
    )
    audit_columns = {
        "created_at": when(existing_row.isNull(), col("created_at")).otherwise(
            existing_row["created_at"]
        ),
        "updated_at": greatest("updated_at", min_updated_at),
    }
    joined = join_stored_rows(
        aggregates, existing, MONTH_KEY, [*MONTHLY_AGGREGATE_COLUMNS, *audit_columns]
    )
    return joined.withColumns(audit_columns).drop(STORED)


def _year_month_columns() -> dict[str, Column]:
    return {"year": year("price_date"), "month": F.month("price_date")}


def _get_distinct_coin_months(daily: DataFrame) -> DataFrame:
    return daily.select("coin_id", *alias_columns(_year_month_columns())).distinct()

"""Raw payload archive, stored as JSON Lines partitioned by day instead of one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabseries.functions.dates import DateLike, format_iso_timestamp, parse_date
from tabseries.operators.ordering import keep_last
from tabseries.sources.snapshots import DAY_KEY, DELIVERY_ORDER, filter_valid_snapshots
from tabseries.sources.versioned import VersionedTable
from tabseries.store.layouts import ARCHIVE


class SnapshotArchive:
    """Stores the latest valid payload per coin and day, regardless of batch arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ARCHIVE)

    def land(self, snapshots: DataFrame) -> None:
        """Merge a batch into the affected day partitions. Invalid snapshots are ignored."""
        candidates = filter_valid_snapshots(snapshots).drop("file_name")
        if self.table.exists():
            candidates = candidates.unionByName(
                self._read(self.table.partitions_of(candidates))
            )
        latest = keep_last(candidates, DAY_KEY, DELIVERY_ORDER)
        # Spark truncates JSON timestamps to milliseconds, which could affect later tie-breaking.
        self.table.write(
            latest.withColumn("fetched_at", format_iso_timestamp("fetched_at")), "patch"
        )

    def read(self, day: DateLike | None = None) -> DataFrame:
        """Read the archived snapshots, optionally for a single day."""
        return self._read(None if day is None else [parse_date(day).isoformat()])

    def payload(self, coin: str, day: DateLike) -> str | None:
        """Return the archived payload for a coin and day, or None if there is none."""
        row = self.read(day).filter(col("coin_id") == coin).first()
        return row["payload"] if row else None

    def _read(self, days: list[str] | None) -> DataFrame:
        fetched_at = col("fetched_at").cast("timestamp_ntz")
        return self.table.read(days).withColumn("fetched_at", fetched_at)

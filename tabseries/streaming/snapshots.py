"""Streaming queries that incrementally update tables from a landing directory of snapshots.

Snapshots can arrive arbitrarily late, so there is no watermark. State never expires, so it is kept
in the target tables instead of a state store. That also lets each batch be reduced per key before
its shuffle. Spark replays the last batch after a failure; every step here is idempotent, so no
records are lost or duplicated.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabseries.operators.ordering import keep_first, keep_last
from tabseries.operators.upsert import resolve_upserts
from tabseries.sources import filesystem
from tabseries.sources.snapshots import (
    DELIVERY_ORDER,
    filter_valid_snapshots,
    with_amounts,
)
from tabseries.sources.tables import SCHEMAS
from tabseries.sources.versioned import VersionedTable
from tabseries.store.prices import PriceStore

_QUOTE_ORDER = ["price_date", *DELIVERY_ORDER]


@dataclass(frozen=True)
class SnapshotStream:
    """Stream the snapshot Parquet files under `path`. Corrections must arrive as new files.

    Without a trigger `interval` such as "10 minutes", a query processes the available data and
    stops, which suits scheduled runs. `files_per_batch` limits the size of each micro-batch.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def load_into(self, store: PriceStore) -> StreamingQuery:
        """Ingest snapshots into a price store's daily, monthly and quarantine tables."""
        return self.start(store.ingest, store.progress_path)

    def keep_latest_quotes(self, quotes: VersionedTable) -> StreamingQuery:
        """Upsert the latest quote for each coin into a `LATEST_QUOTES` table."""
        return self.start(
            partial(update_latest_quotes, quotes), f"{quotes.path}/_progress"
        )

    def record_new_files(self, seen: VersionedTable) -> StreamingQuery:
        """Append each file name to a `SEEN_FILES` table when it first arrives."""
        return self.start(partial(append_new_files, seen), f"{seen.path}/_progress")

    def start(
        self, batch_handler: Callable[[DataFrame], None], checkpoint_path: str
    ) -> StreamingQuery:
        """Call `batch_handler` on each micro-batch, resuming from `checkpoint_path`.

        Intermediate tables are deleted at the end of each batch.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with filesystem.temporary_scope():
                batch_handler(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            self._read()
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def _read(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS["coin_snapshots"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not filesystem.is_file(self.spark, self.path):
            return reader.parquet(self.path)
        # The file source only accepts directories and globs, so pass a single file as `{name}`.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", self.path))


def update_latest_quotes(quotes: VersionedTable, snapshots: DataFrame) -> None:
    """Upsert a batch into `quotes`. A correction for an older date never replaces a newer quote."""
    latest_df = keep_last(
        filter_valid_snapshots(snapshots).drop("file_name"), ["coin_id"], _QUOTE_ORDER
    )
    incoming_df = with_amounts(latest_df, "payload", "price_usd", "market_cap_usd")
    upserts_df = resolve_upserts(
        quotes.read(), incoming_df, ["coin_id"], keep=[], version=_QUOTE_ORDER
    )
    quotes.write(upserts_df, "upsert")


def append_new_files(seen: VersionedTable, snapshots: DataFrame) -> None:
    """Append the batch's earliest record for each new file name, whether or not it is valid."""
    earliest_df = keep_first(snapshots.drop("payload"), ["file_name"], DELIVERY_ORDER)
    seen.append_new(earliest_df, "file_name")

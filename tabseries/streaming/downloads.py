"""Scheduled incremental ingestion from a download folder into a price store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from tabseries.functions.dates import month_start
from tabseries.sources import filesystem
from tabseries.sources.listing import MAX_FILE_BYTES, UNREADABLE
from tabseries.sources.snapshots import (
    files_to_snapshots,
    extract_coin_id,
    extract_price_date,
    extract_file_name,
)
from tabseries.sources.versioned import VersionedTable
from tabseries.store.layouts import PROCESSED_FILES
from tabseries.store.prices import PriceStore
from tabseries.streaming.files import FileStream, split_into_batches
from tabseries.workspace import materialize


class ScheduledLoad:
    """Loads each file in `folder` into `store` once, and records its status in `log`.

    Files are identified by their path relative to the folder. A logged file, whether loaded or
    quarantined, is never reread, so corrections must arrive in a subfolder. Source files are never
    modified, and there is no maximum file age. Downloaders should rename a file to its final name
    only once it is complete.

    Files larger than `max_file_bytes` are quarantined without being read. Unreadable files are
    neither logged nor quarantined: every run retries them, so fixing their permissions is enough.

    With `files_per_batch`, files are processed in batches of about that size, oldest month first.
    Each batch is stored and logged before the next begins, so a failure loses at most one batch of
    work. Files for the same coin-month share a batch, so batch size does not affect the results.

    The log and the streaming checkpoint are stored in `state_dir`. The default location is inside
    the store and resets on bootstrap. Each additional source folder needs its own `state_dir`.
    """

    def __init__(
        self,
        store: PriceStore,
        folder: str,
        state_dir: str | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
        files_per_batch: int | None = None,
    ):
        if files_per_batch is not None and files_per_batch < 1:
            raise ValueError(
                f"files_per_batch must be at least 1, not {files_per_batch}"
            )
        self.store = store
        self.files_per_batch = files_per_batch
        self.state_dir = state_dir or f"{store.progress_path}-downloads"
        self.log = VersionedTable(store.spark, f"{self.state_dir}/log", PROCESSED_FILES)
        claims_path = f"{self.state_dir}/claims"
        self._files = FileStream(store.spark, str(folder), claims_path, max_file_bytes)

    def run(self, run_number: int | None = None) -> DataFrame:
        """Resume any interrupted run, load the new files, and return their log rows.

        `run_number` defaults to the highest in the log plus one. Files claimed by an interrupted
        run keep that run's number. A run with no new files is a no-op. New files that were
        unreadable, or deleted before processing, are returned with the status 'deferred'.
        """
        initial_log, claims = self.log.read(), []
        query = (
            self._files.read()
            .writeStream.foreachBatch(lambda batch, _batch_id: self._load(batch))
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .start()
        )
        try:
            query.processAllAvailable()
            with filesystem.temporary_scope():
                processed_files = self.log.read()
                if run_number is None:
                    run_number = (
                        processed_files.agg(F.max("run_number")).first()[0] or 0
                    ) + 1
                new_files = self._files.new_files(processed_files)
                for batch in split_into_batches(
                    new_files, _build_file_group_key(), self.files_per_batch
                ):
                    claims.append(self._files.claim(batch, run_number))
                    query.processAllAvailable()
        finally:
            query.stop()
        final_log = self.log.read()
        claimed_paths = self._files.paths_in(claims)
        deferred = claimed_paths.join(final_log, "path", "left_anti").select(
            "path",
            extract_file_name().alias("file_name"),
            lit(run_number).alias("run_number"),
            lit("deferred").alias("status"),
        )
        new_entries = final_log.join(initial_log, "path", "left_anti")
        return new_entries.unionByName(deferred, allowMissingColumns=True)

    def _load(self, batch: DataFrame) -> None:
        """Load one micro-batch. Every step is idempotent, and the log is written last."""
        with filesystem.temporary_scope():
            readable = batch.filter(~col("problem").eqNullSafe(UNREADABLE))
            files = materialize(files_to_snapshots(readable), "downloads")
            if not files.isEmpty():
                results = self.store.load_files(files)
                self.log.append_new(
                    self.store.with_month_records(results, files), "path"
                )


def _build_file_group_key() -> Column:
    """Build a grouping key from the month and coin in the file name, or the path if undated."""
    month = month_start(extract_price_date(extract_file_name())).cast("string")
    return coalesce(concat(month, extract_coin_id(extract_file_name())), "path")

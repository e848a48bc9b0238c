"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
tasks only emit candidates, each with the offset of its successor. The real records form the chain
starting at offset 0. Pointer jumping resolves that chain, first within each byte range and then
across ranges using joins, in O(log n) iterations for a file with n ranges.

Tasks open archives through PyArrow's file systems: local, S3, GCS, Azure or HDFS.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    when,
)

from tabseries.llm import warc_files
from tabseries.llm.expressions import or_empty
from tabseries.llm.runtime import (
    byte_strings,
    materialize_and_cleanup,
    materialize_coalesced,
    distribute_library,
)
from tabseries.operators.joins import lookup_join
from tabseries.sources import filesystem

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 4 << 20
TASK_BYTES = 128 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CANDIDATE_SCHEMA = """
    file string, start long, offsets array<long>, successors array<long>, exits array<long>"""

# Maps output column names to WARC header fields.
_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new or empty directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as a response and the
    rest as revisits of it. Duplicate rows produce duplicate records, and a page with a null id is
    always a response. A null URL is written as `about:blank`. `gzip_level=None` disables
    compression. Empty input produces no files.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    distribute_library(spark)
    uri = filesystem.make_folder(spark, output_dir)
    extension = "warc" if gzip_level is None else "warc.gz"
    payload = or_empty("html").cast("binary")
    digest = sha2(payload, 256).alias("digest")
    pages = pages.select("page_id", "url", payload.alias("payload"), digest)
    joined = lookup_join(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(byte_strings(batch[0]) for batch in batches)
        if first := next(records, None):
            target = f"{uri}/part-{TaskContext.get().partitionId():06d}.{extension}"
            temp_path = warc_files.write_temp_archive(
                target, chain([first], records), gzip_level
            )
            yield pa.record_batch({"uri": [target], "draft": [temp_path]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for temp_file in chain.from_iterable(batch.to_pylist() for batch in batches):
            warc_files.commit_temp_archive(**temp_file)
        yield from ()

    records = joined.select(
        _format_record(captured_at or datetime.now(UTC)).alias("record")
    )
    # A failed task's Python worker only sees its input end early, and may outlive the retry.
    # Commit only the temp files of task attempts that Spark marked as successful.
    temp_files = materialize_and_cleanup(
        records.mapInArrow(write_partition, "uri string, draft string"), "drafts"
    )
    temp_files.mapInArrow(commit_files, "unused int").write.format("noop").mode(
        "append"
    ).save()


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path`, returning one row per record.

    The columns are `file`, `offset`, `record_type`, `record_id`, `refers_to_record`, `url`,
    `captured_at`, `page_id` and `payload` (the content block without its HTTP header). Missing
    fields are null. A truncated or corrupt record chain raises an error if `strict` is true;
    otherwise the records before the invalid one are returned.
    """
    distribute_library(spark)
    listing = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    files = listing.select(col("_metadata.file_path").alias("file"), "length").filter(
        "length > 0"
    )
    files = materialize_coalesced(files, "files")
    n_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    n_partitions = max(
        math.ceil((n_bytes or 0) / TASK_BYTES),
        2 * spark.sparkContext.defaultParallelism,
    )
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.select("file", "length", explode(starts).alias("start")).select(
        "file", "start", least(col("start") + range_bytes, "length").alias("end")
    )
    scanned = ranges.repartition(n_partitions).mapInArrow(_scan, _CANDIDATE_SCHEMA)
    candidates = materialize_and_cleanup(scanned, "candidates")
    boundaries = _find_range_boundaries(
        candidates, math.ceil((max_file_bytes or 1) / range_bytes)
    )
    if strict:
        _validate_record_chains(files, boundaries)
    header_schema = ", ".join(f"{name} string" for name in _COLUMNS)
    return (
        candidates.drop("exits")
        .join(boundaries.drop("exit"), ["file", "start"])
        .repartition(n_partitions)
        .mapInArrow(_read, f"file string, offset long, {header_schema}, payload binary")
        .withColumn("page_id", col("page_id").try_cast("long"))
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy `inherited_cols` and the page id (as `refers_to`) from each response to its revisits.

    These columns are null if the response is not in `records`. `records` is scanned multiple times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("refers_to", *inherited_cols)
    responses = (
        records.filter(~is_revisit)
        .select("record_id", "page_id", *inherited_cols)
        .toDF("refers_to_record", "refers_to", *inherited_cols)
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = lookup_join(revisits, responses, ["refers_to_record"], "left")
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate pages with their `original` page id. Only digests and ids are shuffled."""
    large_pages = pages.filter(length("payload") >= min_bytes)
    digests = materialize_and_cleanup(
        large_pages.select("page_id", "digest"), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    duplicates = lookup_join(digests, groups.filter("n > 1").drop("n"), ["digest"])
    return duplicates.filter("page_id > original").distinct()


def _format_record(captured_at: datetime) -> Column:
    def build_record_id(id_col: str) -> Column:
        md5 = F.md5(concat_ws(":", id_col, "digest"))
        pattern = "(.{8})(.{4}).(.{3}).(.{3})(.*)"
        return regexp_replace(md5, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        """Serialize a header, omitting fields with null values."""
        lines = (
            concat(lit(f"{name}: "), fields[name].cast("string")) for name in fields
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = col("original").isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        format_header("WARC/1.1", fields), http_header, body, lit(warc_files.RECORD_END)
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        offsets, successors = warc_files.scan_range(
            split["file"], split["start"], split["end"]
        )
        yield pa.record_batch(
            {
                "file": [split["file"]],
                "start": [split["start"]],
                "offsets": [offsets],
                "successors": [successors],
                "exits": [warc_files.find_chain_exits(offsets, successors)],
            }
        )


def _find_range_boundaries(
    candidates: DataFrame, max_ranges_per_file: int
) -> DataFrame:
    """Return (file, start, entry, exit): where the record chain enters and exits each range."""
    links = candidates.select(
        "file", "start", inline(arrays_zip("offsets", "exits"))
    ).toDF("file", "start", "entry", "exit")
    # A chain can enter a range only at offset 0 or at the exit of an earlier range.
    entry_points = links.select(
        "file", explode(array(lit(0), "exit")).alias("entry")
    ).distinct()
    state = links.join(entry_points, ["file", "entry"], "left_semi").withColumns(
        {"jump": col("exit"), "reached": col("entry") == 0}
    )
    for _ in range((max_ranges_per_file - 1).bit_length()):
        state = materialize_coalesced(state, "chains")
        reachable = state.filter("reached").selectExpr(
            "file", "jump AS entry", "true AS hit"
        )
        next_hops = state.selectExpr("file", "entry AS jump", "jump AS further")
        state = (
            state.join(reachable, ["file", "entry"], "left")
            .join(next_hops, ["file", "jump"], "left")
            .withColumn("reached", col("reached") | isnotnull("hit"))
            .withColumn("jump", col("further"))
            .drop("hit", "further")
        )
    return materialize_coalesced(
        state.filter("reached").select("file", "start", "entry", "exit"), "entries"
    )


def _validate_record_chains(files: DataFrame, boundaries: DataFrame) -> None:
    ends = boundaries.groupBy("file").agg(F.max("exit").alias("end"))
    corrupt_file = (
        files.join(ends, "file", "left")
        .fillna(0, ["end"])
        .filter("end < length")
        .first()
    )
    if corrupt_file:
        raise ValueError(
            f"{corrupt_file.file} has no whole record at byte {corrupt_file.end}"
        )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            file = batch["file"][row].as_py()
            entry = batch["entry"][row].as_py()
            chain_links = (
                batch[name][row].values.to_numpy() for name in ("offsets", "successors")
            )
            record_offsets = warc_files.find_reachable_candidates(
                *chain_links, entry
            ).tolist()
            records = list(warc_files.read_records(file, record_offsets))
            columns = {
                name: pa.array(
                    [fields.get(field) for _, fields, _ in records], pa.string()
                )
                for name, field in _COLUMNS.items()
            }
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(records)),
                    "offset": pa.array(
                        [offset for offset, _, _ in records], pa.int64()
                    ),
                    **columns,
                    "payload": pa.array(
                        [_extract_payload(*record[1:]) for record in records],
                        pa.binary(),
                    ),
                }
            )


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block

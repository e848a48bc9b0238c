"""Shuffle a corpus in two passes and write it as shards of equal row counts.

Pass one scatters the records into memory-sized buckets by a seeded hash. Pass two gives each
bucket a Fisher-Yates shuffle. The buckets, laid end to end, are a random order of all records,
which is cut into shards. Records cross the network once, and no Python runs in the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tabseries.llm.expressions import indices, let, or_empty
from tabseries.llm.runtime import get_shuffle_partitions, salt_skewed_keys

BUCKET_BYTES = 4 << 20

_RECORD_OVERHEAD_BYTES = 256
_BUCKETS_PER_BLOCK = 4096
_EXACT_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to the new folder `path`, and return them as read back.

    Each row gains `shard`, from 0, and `slot`, its gapless place in the shard. Row counts of shards
    are at most one apart. A shard is the folder `shard=N`, whose files hold the slots in the order
    of their names. The order depends on the rows, `seed` and `bucket_bytes`, not on how the input
    is partitioned. All columns count towards a row's place and a bucket's size.

    Null ids and texts are values like any other. Repeated rows each get a slot, in one bucket
    unless they would crowd it. An empty table gives an empty folder.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs = docs.drop("shard", "slot")
    # As JSON, columns of any type have a size and a hash.
    rest = to_json(struct("*").dropFields("text"), _EXACT_TIMES)
    n_bytes = octet_length(or_empty("text")).cast("long") + octet_length(rest)
    records = docs.select(
        xxhash64(lit(seed), "text", rest).alias("lot"),
        (n_bytes + _RECORD_OVERHEAD_BYTES).alias("bytes"),
        struct("*").alias("record"),
    )
    records, lots = salt_skewed_keys(records, bucket_bytes)
    n_rows, n_bytes = lots.agg(F.sum("rows"), F.sum("bytes")).first()
    buckets = math.ceil((n_bytes or 1) / bucket_bytes)
    tasks = min(buckets, get_shuffle_partitions(docs.sparkSession))

    def scattered(df: DataFrame) -> DataFrame:
        task = expr(f"bucket * {tasks} div {buckets}").cast("int")
        return df.withColumn("task", task).repartitionById(tasks, "task")

    bucket = pmod("lot", lit(buckets))
    firsts = scattered(_compute_bucket_offsets(lots.withColumn("bucket", bucket)))
    filled = (
        scattered(records.withColumn("bucket", bucket))
        .groupBy("task", "bucket")
        .agg(collect_list(struct("lot", "record")).alias("rows"))
        .join(_group_offsets_by_task(firsts).hint("shuffle_hash"), "task")
    )
    placed = filled.select(inline(_shuffle_bucket(seed)))
    shard = expr(f"place * {shards} div {n_rows or 1}").cast("int")
    slot = col("place") - expr(f"(shard * {n_rows or 1}L + {shards - 1}) div {shards}")
    sharded = placed.withColumn("shard", shard).select(
        "record.*", slot.alias("slot"), "shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: Column, draw: Callable[[Column], Column]) -> Column:
    """The array 0, 1, ..., `size` - 1 after each step i has swapped places i and `draw(i)` <= i.

    Arrays cannot be changed in place, so the swaps are traced instead of done. Step i puts element
    i at place `draw(i)`. It stays there until a later step k draws that place and takes it to place
    k, and so on. Sorting the steps by place shows each one's follower, and doubling finds the end
    of each chain: n log n work for exactly the loop's result.
    """

    def events(step: Column) -> Column:
        """A step touches two places: the one that it draws, and its own."""

        def event(place: Column, own: bool) -> Column:
            return struct(
                place.alias("place"), step.alias("step"), lit(own).alias("own")
            )

        return array(event(draw(step).cast("int"), own=False), event(step, own=True))

    def with_followers(ordered: Column) -> Column:
        def follow(event: Column, i: Column) -> Column:
            after = get(ordered, i + 1)
            return event.withField(
                "next", when(after["place"] == event["place"], after["step"])
            )

        return transform(ordered, follow)

    def arrange(followed: Column) -> Column:
        own = F.filter(followed, lambda event: event["own"])
        hops = transform(own, lambda event: coalesce(event["next"], event["place"]))
        doublings = indices(ceil(log2(greatest(size, lit(1)))))
        chain_ends = aggregate(
            doublings, hops, lambda to, _: transform(to, lambda p: to[p])
        )

        def final_order(ends: Column) -> Column:
            def rest(event: Column) -> Column:
                place = coalesce(get(ends, event["next"]), event["place"])
                return struct(place.alias("place"), event["step"].alias("element"))

            drawn = F.filter(followed, lambda event: ~event["own"])
            return sort_array(transform(drawn, rest))["element"]

        return let(chain_ends, final_order)

    by_place = sort_array(flatten(transform(indices(size), events)))
    return let(let(by_place, with_followers), arrange)


def _compute_bucket_offsets(lots: DataFrame) -> DataFrame:
    """For each bucket, the number of rows before it. Only totals of blocks are collected."""
    block = expr(f"bucket div {_BUCKETS_PER_BLOCK}").cast("int")
    counts = (
        lots.groupBy("bucket")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("block", block)
    )
    totals = dict(counts.groupBy("block").sum("rows").collect())
    in_order = (totals.get(index, 0) for index in range(max(totals, default=0)))
    before_block = array(
        *(lit(n).cast("long") for n in accumulate(in_order, initial=0))
    )
    within = F.sum("rows").over(Window.partitionBy("block").orderBy("bucket")) - col(
        "rows"
    )
    return counts.select("bucket", (before_block[col("block")] + within).alias("first"))


def _group_offsets_by_task(firsts: DataFrame) -> DataFrame:
    entries = collect_list(struct("bucket", "first"))
    return firsts.groupBy("task").agg(map_from_entries(entries).alias("firsts"))


def _shuffle_bucket(seed: int) -> Column:
    """A bucket's records with their places. They are sorted first, as they arrive in any order."""
    rows, bucket = col("rows"), col("bucket")

    def sort_key(row: Column, i: Column) -> Column:
        return struct(
            row["record"]["doc_id"].alias("id"), row["lot"].alias("lot"), i.alias("i")
        )

    def draw(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), bucket, step), step + 1)

    def deal(first: Column, by_id: Column) -> Column:
        return transform(
            fisher_yates(F.size(rows), draw),
            lambda element, i: struct(
                (first + i).alias("place"),
                rows[by_id[element]]["record"].alias("record"),
            ),
        )

    by_id = sort_array(transform(rows, sort_key))["i"]
    return let(
        col("firsts")[bucket], lambda first: let(by_id, lambda ids: deal(first, ids))
    )

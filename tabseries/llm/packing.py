"""Pack tokenized documents into as few fixed-length training sequences as the search can find.

Pieces are distributed evenly across groups of bounded size, and each group is packed in one task by
bin completion. Only lengths are shuffled to those tasks. Partitioning adds at most about one
partially filled sequence per group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tabseries.llm.bin_completion import pack_lengths
from tabseries.llm.expressions import unique_column_name
from tabseries.llm.runtime import materialize_and_cleanup, distribute_library
from tabseries.operators.ordering import number_rows

GROUP_PIECES = 20_000
MAX_STALLED_ROUNDS = 3

_GROUPS_PER_TASK = 32


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    group_pieces: int = GROUP_PIECES,
    max_stalled_rounds: int | None = MAX_STALLED_ROUNDS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Each sequence is filled contiguously from offset 0. Every row is assigned without splitting,
    including duplicates and rows with null ids, and other columns are preserved.

    The search in each group stops at the lower bound, or after `max_stalled_rounds` consecutive
    rounds without improvement. With None it runs until the packing is proven optimal, which is only
    practical for small groups. A length that is null or outside 1 to `max_tokens` raises an error.
    """
    distribute_library(pieces.sparkSession)
    join_key = unique_column_name(pieces, "piece_key")
    # The generated ids can change on recomputation, so materialize them to keep the join key stable.
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        join_key, monotonically_increasing_id()
    )
    keyed = materialize_and_cleanup(keyed, "pieces")
    sort_hash = xxhash64("doc_id", "piece").alias("lot")
    lengths = keyed.select(col(join_key).alias("key"), "length", sort_hash)
    numbered, n_pieces = number_rows(lengths, ["lot", "length"], "number", start=0)
    n_groups = max(math.ceil(n_pieces / group_pieces), 1)
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_groups, 4 * parallelism), n_groups // _GROUPS_PER_TASK)
    assignments = (
        numbered.drop("lot")
        .withColumn("group", (col("number") % n_groups).cast("int"))
        .repartitionById(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _place(group, max_tokens, max_stalled_rounds),
            "key long, sequence_id long, offset long",
        )
    )
    return keyed.join(assignments.withColumnRenamed("key", join_key), join_key).drop(
        join_key
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with `sequence_id`, `doc_ids`, `offsets` and `token_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _place(
    group: pa.Table, max_tokens: int, max_stalled_rounds: int | None
) -> pa.Table:
    """Pack one group. Each sequence's id is the row number of its first piece."""
    group = group.sort_by("number")
    lengths = group["length"].fill_null(0).to_numpy().tolist()
    row_numbers = group["number"].to_numpy()
    if not 1 <= min(lengths) <= max(lengths) <= max_tokens:
        raise ValueError(f"every length must be from 1 to {max_tokens}")
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_lengths in pack_lengths(lengths, max_tokens, max_stalled_rounds):
        rows = [rows_by_length[length].pop() for length in bin_lengths]
        sequence_ids[rows] = row_numbers[rows[0]]
        offsets[rows] = list(accumulate(bin_lengths[:-1], initial=0))
    return pa.table(
        {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
    )

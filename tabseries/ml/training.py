"""Feature vectors and training tables for MLlib's iterative estimators."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from tabseries.functions.aggregates import varies
from tabseries.workspace import get_cache_capacity, checkpoint

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"

MIN_ROWS_PER_TASK = 20_000
MAX_BYTES_PER_TASK = 192 << 20
SMALL_INPUT_TASKS = 16
MAX_HASHED_TASKS = 2

_SAMPLES_PER_TASK = 400
_ONE_TASK_BYTES = 5 << 20
# In addition to a row's bins, MLlib caches object headers and bootstrap counts or residuals.
_CACHED_ROW_BYTES, _CACHED_BIN_BYTES = 250, 4
# Blocks use one byte per bin. Boosting caches them with the targets and two sets of residuals.
_TARGET_BYTES, _BLOCK_COPIES = 8, 3


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the `features` column. Inputs must be non-null numeric or vector columns."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES).transform(df)


def get_num_features(features_df: DataFrame) -> int:
    ml_attrs = features_df.schema[FEATURES].metadata.get("ml_attr", {})
    return ml_attrs.get("num_attrs") or len(features_df.first()[FEATURES])


def estimate_cached_bytes(
    features_df: DataFrame, num_rows: int, use_blocks: bool = False
) -> int:
    """Estimate the memory one tree model fit needs to cache `num_rows` binned rows."""
    num_features = get_num_features(features_df)
    if use_blocks:
        return max(num_rows, 1) * _BLOCK_COPIES * (_TARGET_BYTES + num_features)
    return max(num_rows, 1) * (_CACHED_ROW_BYTES + _CACHED_BIN_BYTES * num_features)


def max_concurrent_fits(
    features_df: DataFrame, num_rows: int, use_blocks: bool = False
) -> int:
    """Return how many tree models can train concurrently, reserving a third of memory for tasks."""
    cached_bytes = estimate_cached_bytes(features_df, num_rows, use_blocks)
    return max(get_cache_capacity(features_df.sparkSession) * 2 // 3 // cached_bytes, 1)


def choose_num_partitions(num_rows: int, cached_bytes: int) -> int:
    """Choose a partition count from the training data's row count and cached size.

    Each task adds a full set of histograms to every iteration, regardless of its row count. The
    square root balances that overhead against per-task processing time, until partitions reach
    their maximum size.
    """
    preferred = min(
        ceil(num_rows / MIN_ROWS_PER_TASK),
        ceil(sqrt(cached_bytes / _ONE_TASK_BYTES)),
        SMALL_INPUT_TASKS,
    )
    return max(preferred, ceil(cached_bytes / MAX_BYTES_PER_TASK))


def prepare_training_table(
    train_df: DataFrame,
    key_cols: Sequence[str],
    target_col: str,
    num_rows: int,
    use_blocks: bool = False,
) -> DataFrame:
    """Repartition the training data evenly and checkpoint it.

    MLlib samples by partition and row position. To make a seed reproduce the same model on any
    cluster, the partition count depends only on the table's shape, and rows are partitioned and
    sorted by their values and the unique key `key_cols`.

    Each task shuffles one histogram per tree node, and only empty ones compress well. Rows in a node
    have similar targets, so range partitioning by `target_col` leaves most histograms empty.
    """
    num_partitions = choose_num_partitions(
        num_rows, estimate_cached_bytes(train_df, num_rows, use_blocks)
    )
    if num_partitions <= MAX_HASHED_TASKS:
        partitioned_df = train_df.repartition(
            num_partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
    else:
        partitioned_df = _range_partition(
            train_df, key_cols, target_col, num_rows, num_partitions
        ).sortWithinPartitions(target_col, *key_cols)
    return checkpoint(partitioned_df.drop(*key_cols))


def _range_partition(
    df: DataFrame,
    key_cols: Sequence[str],
    target_col: str,
    num_rows: int,
    num_partitions: int,
) -> DataFrame:
    """Range partition evenly by `target_col`, breaking ties by a hash of the key.

    `repartitionByRange` is avoided because its boundaries depend on the input partitioning.
    """
    value = col(target_col)
    key_hash = xxhash64(*key_cols)
    is_sampled = (
        pmod(key_hash, lit(max(num_rows // (num_partitions * _SAMPLES_PER_TASK), 1)))
        == 0
    )
    samples = sorted(df.filter(is_sampled).select(value, key_hash).collect())
    bounds = (
        [samples[len(samples) * i // num_partitions] for i in range(1, num_partitions)]
        if samples
        else []
    )
    return df.repartitionById(
        num_partitions, _range_partition_id(value, key_hash, bounds)
    )


def _range_partition_id(
    value: Column, key_hash: Column, bounds: Sequence[Row], offset: int = 0
) -> Column:
    """Return `offset` plus the count of sorted `bounds` <= (`value`, `key_hash`), by binary search."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    bound_value, bound_hash = bounds[mid]
    is_below = (value < bound_value) | (value == bound_value) & (key_hash < bound_hash)
    left_id = _range_partition_id(value, key_hash, bounds[:mid], offset)
    right_id = _range_partition_id(value, key_hash, bounds[mid + 1 :], offset + mid + 1)
    return when(is_below, left_id).otherwise(right_id)


def weighted_examples(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate training rows into `features` and `label`, with the row count as `weight`.

    A weighted fit produces the same model. With low-cardinality features, the table scanned in each
    iteration stays bounded as the input grows.
    """
    counts_df = checkpoint(
        train_df.groupBy(*columns, LABEL).agg(count("*").alias(WEIGHT))
    )
    # MLlib divides by each feature's stddev and stalls if rounding makes it nonzero for a constant.
    # Zero out constant features: zeros have no rounding error, and the coefficient is 0 either way.
    varying_flags = counts_df.agg(*map(varies, columns)).first()
    zero_exprs = {
        name: lit(0.0)
        for name, is_varying in zip(columns, varying_flags)
        if not is_varying
    }
    return with_feature_vector(counts_df.withColumns(zero_exprs), columns).drop(
        *columns
    )

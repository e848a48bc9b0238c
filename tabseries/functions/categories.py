"""Recoding, ordering and binning of categorical values. String matching is always exact."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, from_json, lit, nullif, when

from tabseries.frames import ColumnOrName, as_column


def recode(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace the levels named in `mapping`; all other values pass through."""
    value = as_column(value)
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)


def keep_levels(value: ColumnOrName, levels: Iterable[Any]) -> Column:
    """Return the value if it is in `levels`, otherwise null."""
    value = as_column(value)
    return when(value.isin(*levels), value)


def remove_levels(value: ColumnOrName, levels: Iterable[Any]) -> Column:
    """Replace the given levels or missing-value markers with null."""
    value = as_column(value)
    return when(~value.isin(*levels), value)


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the string in `levels`, or null if not found."""
    # A single JSON literal, which Spark constant-folds, builds much faster than hundreds of literals.
    levels_array = from_json(lit(json.dumps(list(levels))), "array<string>")
    return nullif(array_position(levels_array, as_column(value)) - 1, lit(-1)).cast(
        "int"
    )


def interval_label(
    value: ColumnOrName, intervals: Mapping[str, tuple[float, float]]
) -> Column:
    """Return the label of the `(low, high]` interval containing the value, or null if none does."""
    value = as_column(value)
    return coalesce(
        *(
            when((value > low) & (value <= high), name)
            for name, (low, high) in intervals.items()
        )
    )


def threshold_label(
    value: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the label of the highest threshold <= the value, or `default` if null or unmatched."""
    value = as_column(value)
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *(when(value >= thresholds[name], name) for name in sorted_labels), lit(default)
    )

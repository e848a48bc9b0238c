"""Top-k co-occurrences in a many-to-many join, avoiding fan-out on keys hot on both sides."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    desc,
    lit,
    xxhash64,
    zeroifnull,
)

from tabseries.operators.frequencies import value_counts
from tabseries.operators.joins import balanced_join, lookup_join
from tabseries.operators.ordering import top_per_group
from tabseries.workspace import materialize, reuse

CROWDED_LINK_PARTNERS = 50


def top_cooccurrences(
    items: DataFrame, partners: DataFrame, link: str, item: str, partner: str, k: int
) -> DataFrame:
    """Return the `k` most frequent `partner` values for each `item` in a join on `link`.

    The result has the exact joined row count `n` and the rank `place`, with ties broken by
    ascending partner. Null items and partners are dropped.
    """
    items = items.select(link, item).dropna()
    weights = reuse(
        value_counts(partners, [link, partner], "_weight"), "partner-weights"
    )
    fanouts = value_counts(weights, [link], "_crowd")
    max_fanout = fanouts.agg(F.max("_crowd")).first()[0] or 0
    if max_fanout <= CROWDED_LINK_PARTNERS:
        joined = lookup_join(items, weights, [link])
        totals = joined.groupBy(item, partner).agg(F.sum("_weight").alias("n"))
    else:
        # When some keys have very high fan-out, mid-sized keys are cheaper to join than to profile.
        hot_keys = fanouts.filter(
            col("_crowd") > max(CROWDED_LINK_PARTNERS, isqrt(max_fanout))
        )
        hot_keys = materialize(hot_keys.select(link), "crowded")
        totals = _count_top_k_candidates(
            items, weights, hot_keys, link, item, partner, k
        )
    return top_per_group(totals, [item], [desc("n"), partner], k)


def _count_top_k_candidates(
    items: DataFrame,
    weights: DataFrame,
    hot_keys: DataFrame,
    link: str,
    item: str,
    partner: str,
    k: int,
) -> DataFrame:
    """Return the exact count `n` for every partner that could rank in an item's top `k`.

    An item's profile is a 128-bit fingerprint of its row counts per hot key. Hot keys are joined
    once per profile rather than per item. A partner that matches an item only on hot keys and is
    outside the profile's top `k` is pruned, since at least `k` other partners outrank it.
    """
    item_counts = reuse(value_counts(items, [link, item], "_rows"), "item-counts")
    hot_counts = materialize(
        lookup_join(item_counts, hot_keys, [link], "left_semi"), "on-crowded"
    )
    hashes = (bit_xor(xxhash64(lit(seed), link, "_rows")) for seed in range(2))
    profiles = hot_counts.groupBy(item).agg(concat_ws(":", *hashes).alias("_profile"))
    profiles = materialize(profiles, "profiles")

    pair_count = col("_rows") * col("_weight")
    profile_keys = lookup_join(hot_counts, profiles, [item]).drop(item).distinct()
    hot_weights = lookup_join(weights, hot_keys, [link], "left_semi")
    hot_pairs = balanced_join(
        materialize(profile_keys, "profile-links"), hot_weights, [link]
    )
    hot_totals = hot_pairs.groupBy("_profile", partner).agg(
        F.sum(pair_count).alias("_met")
    )
    hot_totals = materialize(hot_totals, "in-crowds")
    top_partners = top_per_group(hot_totals, ["_profile"], [desc("_met"), partner], k)

    cold_counts = lookup_join(item_counts, hot_keys, [link], "left_anti")
    cold_weights = lookup_join(weights, hot_keys, [link], "left_anti")
    candidates = (
        lookup_join(cold_counts, cold_weights, [link], key_source=item_counts)
        .select(item, partner, pair_count.alias("n"))
        .union(
            lookup_join(profiles, top_partners, ["_profile"]).select(
                item, partner, lit(0)
            )
        )
        .groupBy(item, partner)
        .agg(F.sum("n").alias("n"))
    )
    profiled = lookup_join(candidates, profiles, [item], "left", compute_once=True)
    combined = lookup_join(
        profiled, hot_totals, ["_profile", partner], "left", compute_once=True
    )
    return combined.select(item, partner, (col("n") + zeroifnull("_met")).alias("n"))

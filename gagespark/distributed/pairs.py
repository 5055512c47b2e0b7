"""Pairwise moments of items that co-occur in groups, such as testers that measured the same units.

This computes a sparse Gram matrix. Each task pre-aggregates its groups into one row per item pair,
so the full set of (group, pair) rows is never materialized or shuffled.

The cost of a group is still quadratic in its size, so very wide groups need skew handling. A pair that
shares `min_common` groups must occur in at least one group outside the `min_common - 1` widest. Those
groups are therefore excluded from pair generation and only joined to the candidate pairs from the rest.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, size, sort_array, struct

from gagespark.distributed.joins import LookupTable, join_lookup
from gagespark.distributed.ordering import get_top_n_per_group
from gagespark.distributed.staging import staged

# Groups of up to this many items are cheap enough to aggregate without skew handling.
MAX_NARROW_GROUP_SIZE = 256

# A task compacts its buffered partial aggregates above this many rows, and flushes them if over half as many remain.
HELD_PAIRS = 1_000_000

_SERIES = ("a", "b", "diff")
_PRODUCT_TERMS = {
    "ss_a": ("a", "a"),
    "ss_b": ("b", "b"),
    "ss_diff": ("diff", "diff"),
    "sp_ab": ("a", "b"),
}
_PAIR_KEYS = ["scope", "item_a", "item_b"]
_MOMENT_COLUMNS = [*(f"mean_{name}" for name in _SERIES), *_PRODUCT_TERMS]
_MOMENTS_SCHEMA = "scope string, item_a string, item_b string, n bigint, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)


def compute_pairwise_moments(
    values_df: DataFrame, min_common: int, narrow_group: int = MAX_NARROW_GROUP_SIZE
) -> DataFrame:
    """Compute the moments of every item pair that shares at least `min_common` groups within a scope.

    `values_df` has one `value` per `scope` (string), `group` and `item` (string). The result has `scope`,
    `item_a` and `item_b` in sorted order, and the number of shared groups `n`. For the two values and their
    difference it has the means `mean_a`, `mean_b`, `mean_diff` and the centred sums of squares `ss_a`, `ss_b`,
    `ss_diff`, which are exactly 0 for a constant series. `sp_ab` is the centred sum of products.
    """
    values_df = staged(values_df.select("scope", "group", "item", "value"))
    if _find_wide_groups(values_df, narrow_group).isEmpty():
        partials_df = _aggregate_pairs(values_df)
    else:
        partials_df = _aggregate_pairs_with_skew_handling(
            values_df, min_common, narrow_group
        )
    return _merge_partial_moments(partials_df).where(col("n") >= min_common)


def _find_wide_groups(values_df: DataFrame, narrow_group: int) -> DataFrame:
    return (
        values_df.groupBy("scope", "group").count().where(col("count") > narrow_group)
    )


def _aggregate_pairs_with_skew_handling(
    values_df: DataFrame, min_common: int, narrow_group: int
) -> DataFrame:
    """Yield the same qualifying pairs as `_aggregate_pairs`, pruning items in fewer than `min_common` groups first."""
    frequent_items_df = (
        values_df.groupBy("scope", "item").count().where(col("count") >= min_common)
    )
    values_df = staged(
        join_lookup(
            values_df, frequent_items_df, ["scope", "item"], "left_semi"
        ).select(*values_df.columns)
    )
    widest_df = get_top_n_per_group(
        _find_wide_groups(values_df, narrow_group),
        ["scope"],
        [desc("count"), "group"],
        min_common - 1,
    )
    skewed_groups = LookupTable(widest_df, ["scope", "group"])
    partials_df = staged(_aggregate_pairs(skewed_groups.join(values_df, "left_anti")))
    return partials_df.unionByName(
        _compute_moments_for_pairs(
            partials_df.select(*_PAIR_KEYS).distinct(),
            skewed_groups.join(values_df, "left_semi"),
        )
    )


def _aggregate_pairs(values_df: DataFrame) -> DataFrame:
    members = sort_array(collect_list(struct("item", "value")))
    groups_df = values_df.groupBy("scope", "group").agg(members.alias("members"))
    return (
        groups_df.where(size("members") > 1)
        .select("scope", "members")
        .mapInArrow(_aggregate_partition_pairs, _MOMENTS_SCHEMA)
    )


def _compute_moments_for_pairs(pairs_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the partial moments that the groups in `values_df` contribute to the given pairs."""
    matched_df = pairs_df.join(
        values_df.toDF("scope", "group", "item_a", "mean_a"), ["scope", "item_a"]
    ).join(
        values_df.toDF("scope", "group", "item_b", "mean_b"),
        ["scope", "group", "item_b"],
    )
    initial_moments = {
        "n": lit(1),
        "mean_diff": col("mean_a") - col("mean_b"),
        **dict.fromkeys(_PRODUCT_TERMS, lit(0.0)),
    }
    return matched_df.drop("group").withColumns(initial_moments)


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge the partial moments of each pair. Each task produces only a few rows per pair."""
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    n = col("n")
    offsets_df = partials_df.withColumns(
        {
            name: col(f"mean_{name}") - F.min(f"mean_{name}").over(pair_window)
            for name in _SERIES
        }
    )
    mean_offsets = {name: F.sum(n * col(name)) / F.sum(n) for name in _SERIES}
    means = [
        (F.min(f"mean_{name}") + mean_offsets[name]).alias(f"mean_{name}")
        for name in _SERIES
    ]
    products = [
        (
            F.sum(col(name) + n * col(x) * col(y))
            - F.sum(n) * mean_offsets[x] * mean_offsets[y]
        ).alias(name)
        for name, (x, y) in _PRODUCT_TERMS.items()
    ]
    return offsets_df.groupBy(*_PAIR_KEYS).agg(F.sum(n).alias("n"), *means, *products)


def _aggregate_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    code_by_string: dict[str, int] = {}

    def encode_strings(strings: pa.Array) -> np.ndarray:
        encoded = strings.dictionary_encode()
        codes = np.array(
            [
                code_by_string.setdefault(string, len(code_by_string))
                for string in encoded.dictionary.to_pylist()
            ]
        )
        return codes[encoded.indices.to_numpy()]

    def decode_to_batch(moments_pdf: pd.DataFrame) -> pa.RecordBatch:
        strings = pa.array(list(code_by_string))
        return pa.record_batch(
            {
                **moments_pdf,
                **{
                    name: strings.take(moments_pdf[name].to_numpy())
                    for name in _PAIR_KEYS
                },
            }
        )

    partials = []
    for batch in batches:
        group_sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten()
        scope_codes = np.repeat(encode_strings(batch["scope"]), group_sizes)
        item_codes = encode_strings(members.field("item"))
        values = members.field("value").to_numpy()
        left_idx = np.arange(len(values))
        group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
        for offset in range(1, group_sizes.max()):
            left_idx = left_idx[left_idx + offset < group_ends[left_idx]]
            a, b = values[left_idx], values[left_idx + offset]
            pairs = {
                "scope": scope_codes[left_idx],
                "item_a": item_codes[left_idx],
                "item_b": item_codes[left_idx + offset],
                "n": 1,
            }
            moments = {
                "mean_a": a,
                "mean_b": b,
                "mean_diff": a - b,
                **dict.fromkeys(_PRODUCT_TERMS, 0.0),
            }
            partials.append(_pool_moments(pd.DataFrame(pairs | moments)))
            if sum(map(len, partials)) > HELD_PAIRS:
                partials = [_pool_moments(pd.concat(partials))]
                if len(partials[0]) > HELD_PAIRS // 2:
                    yield decode_to_batch(partials.pop())
    if partials:
        yield decode_to_batch(_pool_moments(pd.concat(partials)))


def _pool_moments(partials_pdf: pd.DataFrame) -> pd.DataFrame:
    """Pool partial moments into one row per pair, shifting by one of the pair's rows to keep small variances exact."""
    pair_ids = partials_pdf.groupby(_PAIR_KEYS, sort=False).ngroup().to_numpy()
    reference_idx = np.empty(pair_ids.max() + 1, dtype=int)
    reference_idx[pair_ids] = np.arange(len(pair_ids))
    n = partials_pdf["n"].to_numpy()
    pooled = {
        name: partials_pdf[name].to_numpy()[reference_idx] for name in _PAIR_KEYS
    } | {"n": np.bincount(pair_ids, n).astype(np.int64)}
    deviations = {}
    for name in _SERIES:
        means = partials_pdf[f"mean_{name}"].to_numpy()
        offsets = means - means[reference_idx][pair_ids]
        mean_offsets = np.bincount(pair_ids, n * offsets) / pooled["n"]
        pooled[f"mean_{name}"], deviations[name] = (
            means[reference_idx] + mean_offsets,
            offsets - mean_offsets[pair_ids],
        )
    for name, (x, y) in _PRODUCT_TERMS.items():
        pooled[name] = np.bincount(
            pair_ids, partials_pdf[name].to_numpy() + n * deviations[x] * deviations[y]
        )
    return pd.DataFrame(pooled)

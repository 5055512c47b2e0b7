"""Audit how many documents each filter removes under every possible filter order.

A document's outcome under any order depends only on the set of filters it fails. The corpus is therefore
aggregated once into counts per failure bitmask, and the metrics for all orders are derived from those counts.
"""

import json
import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    greatest,
    inline,
    lit,
    struct,
    when,
)

# Seven filters already produce 5,040 permutations.
MAX_FILTERS = 7


def audit_filters(docs: DataFrame, fail_conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    `fail_conditions` maps each filter name to the condition under which a document fails it. `filter_order` is
    the concatenation of the filter names. `docs` must also have the boolean columns `good` and `toxic`.
    The output columns count these documents:

    - `kept`: remaining after this step
    - `removed`: removed by this step, with `good_lost` and `toxic_lost` counting those with each label
    - `redundant`: failing this step's filter, but already removed by an earlier step
    - `unique_fails`: failing only this step's filter
    - `shapley`: removed by this step's filter, summed over all orders

    A null `part` is treated as an empty string, a null condition as a pass, and a null label as false.
    Duplicate rows are counted separately. Empty input produces empty output.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    filter_bits = {name: 1 << index for index, name in enumerate(fail_conditions)}
    mask = sum(
        when(fail_conditions[name], bit).otherwise(0)
        for name, bit in filter_bits.items()
    )
    by_mask = docs.groupBy(
        coalesce(col("part").cast("string"), lit("")).alias("part"), mask.alias("mask")
    ).agg(
        count("*").alias("n"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )
    # Each filter that a document fails is the first to remove it in the same number of orders.
    orders_per_filter = lit(math.factorial(len(fail_conditions))) / greatest(
        bit_count("mask"), lit(1)
    )
    counts = struct(
        "mask",
        "n",
        "good",
        "toxic",
        (col("n") * orders_per_filter.cast("long")).alias("over_orders"),
    )
    by_part = by_mask.groupBy("part").agg(collect_list(counts).alias("masks"))

    current_bit = col("own")
    earlier_bits = col("earlier")

    def is_removed(mask: Column) -> Column:
        return mask.bitwiseAND(earlier_bits + current_bit) == current_bit

    def is_redundant(mask: Column) -> Column:
        return (mask.bitwiseAND(current_bit) > 0) & (mask.bitwiseAND(earlier_bits) > 0)

    return by_part.select("part", "masks", inline(_steps(filter_bits))).select(
        "part",
        "filter_order",
        "step",
        _sum_over_masks(
            "n", lambda mask: mask.bitwiseAND(earlier_bits + current_bit) == 0
        ).alias("kept"),
        _sum_over_masks("n", is_removed).alias("removed"),
        _sum_over_masks("n", is_redundant).alias("redundant"),
        _sum_over_masks("n", lambda mask: mask == current_bit).alias("unique_fails"),
        _sum_over_masks("good", is_removed).alias("good_lost"),
        _sum_over_masks("toxic", is_removed).alias("toxic_lost"),
        _sum_over_masks(
            "over_orders", lambda mask: mask.bitwiseAND(current_bit) > 0
        ).alias("shapley"),
    )


def _steps(filter_bits: Mapping[str, int]) -> Column:
    """Build an array of all steps of all orders, with bitmasks for the current (`own`) and `earlier` filters."""
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[name],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(filter_bits)
        for i, name in enumerate(order)
    ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )


def _sum_over_masks(count_field: str, predicate: Callable[[Column], Column]) -> Column:
    """Sum `count_field` over the part's masks that satisfy `predicate`."""
    matching = F.filter("masks", lambda counts: predicate(counts["mask"]))
    return aggregate(
        matching, lit(0).cast("long"), lambda acc, counts: acc + counts[count_field]
    )

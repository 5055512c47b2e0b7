"""An exact semi-join that avoids shuffling the rows when the join keys are too many to broadcast.

Every key that occurs is known and is either included or excluded. Both sets are hashed into a bitmap of
bounded size. A bit set by only one of the two sets resolves all rows that hash to it. Colliding keys are
rehashed into another bitmap, until the unresolved included keys are few enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from gagespark.distributed.joins import LookupTable, get_broadcast_threshold
from gagespark.distributed.staging import staged

# Rows still unresolved after this many bitmaps fall back to a shuffle join.
MAX_BITMAPS = 3

# Size in a broadcast table of one bitmap row: a 64-bit word each for included and excluded keys.
_WORD_BYTES = 56


def bitmap_semi_join(
    df: DataFrame, keys_df: DataFrame, all_keys_df: DataFrame | None = None
) -> DataFrame:
    """Compute `df.join(keys_df, keys_df.columns, "left_semi")` for distinct keys that each match many rows.

    If all keys that occur in `df` are already available, pass them as `all_keys_df` to save a scan.
    """
    join_keys = keys_df.columns
    n_words = get_broadcast_threshold(df.sparkSession) // _WORD_BYTES
    lookup = LookupTable(
        keys_df.where(" AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)),
        join_keys,
    )
    if lookup.is_small or n_words <= 0:
        return lookup.join(df, "left_semi")

    all_keys_df = (
        df.select(*join_keys).distinct()
        if all_keys_df is None
        else all_keys_df.select(*join_keys)
    )
    excluded_df = all_keys_df.join(lookup.table, join_keys, "left_anti")
    flagged_df = df.withColumn("_keep", lit(None).cast("boolean"))
    is_unresolved = isnull("_verdict")
    for seed in range(MAX_BITMAPS):
        excluded_df = staged(excluded_df)
        slot = pmod(xxhash64(lit(seed), *join_keys), 64 * n_words)
        bitmap_df = _build_bitmap(lookup.table, excluded_df, slot)
        flagged_df = _probe_bitmap(flagged_df, bitmap_df, slot).withColumn(
            "_keep", coalesce("_keep", "_verdict")
        )
        lookup = LookupTable(
            _probe_bitmap(lookup.table, bitmap_df, slot)
            .where(is_unresolved)
            .select(*join_keys),
            join_keys,
        )
        excluded_df = (
            _probe_bitmap(excluded_df, bitmap_df, slot)
            .where(is_unresolved)
            .select(*join_keys)
        )
        if lookup.is_small:
            joined_df = flagged_df.join(
                broadcast(lookup.table.withColumn("_listed", lit(True))),
                join_keys,
                "left",
            )
            matched_df = joined_df.where(coalesce("_keep", "_listed"))
            break
    else:
        matched_df = flagged_df.where("_keep").unionByName(
            lookup.join(flagged_df.where(isnull("_keep")), "left_semi")
        )
    return matched_df.select(*join_keys, *df.drop(*join_keys).columns)


def _build_bitmap(
    included_df: DataFrame, excluded_df: DataFrame, slot: Column
) -> DataFrame:
    """Return the bitmasks of included (`_wanted`) and excluded (`_unwanted`) keys for each 64-slot `_word`."""
    bits_df = _with_bit_position(included_df, slot).select(
        "_word", col("_bit").alias("_wanted"), lit(0).alias("_unwanted")
    )
    bits_df = bits_df.union(
        _with_bit_position(excluded_df, slot).select("_word", lit(0), "_bit")
    )
    return staged(
        bits_df.groupBy("_word").agg(
            *[bit_or(mask_col).alias(mask_col) for mask_col in ("_wanted", "_unwanted")]
        )
    )


def _probe_bitmap(df: DataFrame, bitmap_df: DataFrame, slot: Column) -> DataFrame:
    """Add `_verdict`: whether the row's key is included, or null if included and excluded keys collide in its slot."""
    no_included_key, no_excluded_key = (
        col(mask_col).bitwiseAND(col("_bit")) == 0
        for mask_col in ("_wanted", "_unwanted")
    )
    return (
        _with_bit_position(df, slot)
        .join(broadcast(bitmap_df), "_word", "left")
        .withColumn(
            "_verdict", when(no_included_key, False).when(no_excluded_key, True)
        )
        .drop("_slot", "_bit", *bitmap_df.columns)
    )


def _with_bit_position(df: DataFrame, slot: Column) -> DataFrame:
    position_cols = {
        "_word": shiftright("_slot", 6),
        "_bit": expr("shiftleft(1L, int(_slot % 64))"),
    }
    return df.withColumn("_slot", slot).withColumns(position_cols)

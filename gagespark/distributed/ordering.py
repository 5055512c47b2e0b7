"""Ranking, bounded windows and streak numbering for groups of any size.

A plain window sends each group to one task. These functions instead range-partition the rows into
chunks of similar size, process each chunk independently, and combine the results using one summary
row per group and chunk. Group keys must not be null, and `order_by` must have no ties.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import stage_compressed, staged

SortOrder = Sequence[Column | str]

# Rows of a group that `with_bounded_window_columns` puts in one window partition, excluding the overlap.
ROWS_PER_BLOCK = 2048


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add each row's zero-based index within its group as `output_col`."""
    chunks = staged(
        _index_within_chunks(_range_partition(df, keys, order_by), keys, order_by)
    )
    return _apply_chunk_offsets(chunks, keys, df.columns, output_col)


def index_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    num_partitions: int,
) -> DataFrame:
    """Return each group's distinct values with their zero-based index as `output_col`.

    With more than one partition, the rows are range-partitioned first. A single shuffle then serves both
    deduplication and sorting, and each task only holds the values of its own partition.
    """
    values = df.select(*keys, value_col)
    if num_partitions == 1:
        return with_row_index(values.distinct(), keys, [value_col], output_col)
    chunks = (
        values.repartitionByRange(num_partitions, *keys, value_col)
        .distinct()
        .withColumn("_chunk", spark_partition_id())
    )
    return _apply_chunk_offsets(
        stage_compressed(_index_within_chunks(chunks, keys, [value_col]), "positions"),
        keys,
        values.columns,
        output_col,
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with their one-based rank as `rank_col`.

    For a small `n`, Spark's window group limit prunes each group to `n` rows per input partition
    before the shuffle. Above that optimization's threshold, the rows are ranked with `with_row_index`.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.where(col(rank_col) <= n)
    top_rows = with_row_index(df, keys, order_by, rank_col).where(col(rank_col) < n)
    return top_rows.withColumn(rank_col, (col(rank_col) + 1).cast("int"))


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add window columns whose frames span at most `before` preceding and `after` following rows.

    `build_columns` creates the columns from an ordered window spec. Each group is split into blocks,
    and rows near a block boundary are replicated into the adjacent block for the computation.
    """
    block_rows = max(block_rows, before, after)
    position = col("_position")
    target_blocks = sequence(
        floor((position - after) / block_rows), floor((position + before) / block_rows)
    )
    return (
        with_row_index(df, keys, order_by, "_position")
        .withColumn("_block", explode(target_blocks))
        .where(col("_block") >= 0)
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_block").orderBy(position)))
        )
        .where(col("_block") == floor(position / block_rows))
        .drop("_position", "_block")
    )


def with_streak_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
    output_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add `output_col`, numbering each group's streaks of consecutive equal `value_cols` from 1.

    Set `min_rows` if only streaks of at least that length are needed. Most shorter streaks are then
    filtered out early; any that remain are complete, and the numbering is unaffected.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    current_value = struct(*value_cols)
    is_streak_start = ~current_value.eqNullSafe(lag(current_value).over(chunk_window))
    local_streaks = _range_partition(df, keys, order_by).withColumn(
        "_local", count_if(is_streak_start).over(chunk_window)
    )
    if min_rows > 1:
        is_boundary_streak = col("_local").isin(
            1, F.max("_local").over(Window.partitionBy(*keys, "_chunk"))
        )
        streak_length = count("*").over(Window.partitionBy(*keys, "_chunk", "_local"))
        local_streaks = local_streaks.withColumn(
            "_wanted", is_boundary_streak | (streak_length >= min_rows)
        ).where("_wanted")
    local_streaks = staged(local_streaks)

    chunk_summaries = local_streaks.groupBy(*keys, "_chunk").agg(
        F.max("_local").alias("_stretches"),
        min_by(current_value, "_local").alias("_first"),
        max_by(current_value, "_local").alias("_last"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    n_continuations = count_if(
        col("_first").eqNullSafe(lag("_last").over(group_window))
    ).over(group_window)
    offset = (
        F.sum("_stretches").over(group_window) - col("_stretches") - n_continuations
    )
    offsets = chunk_summaries.select(*keys, "_chunk", offset.alias("_shift"))
    return join_lookup(local_streaks, offsets, [*keys, "_chunk"]).select(
        *df.columns, (col("_local") + col("_shift")).alias(output_col)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls in `value_col` with the last preceding non-null value in the group, as needed for as-of joins."""
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    locally_filled = staged(
        _range_partition(df, keys, order_by).withColumn(
            value_col, last(value_col, ignorenulls=True).over(running_window)
        )
    )
    chunk_summaries = locally_filled.groupBy(*keys, "_chunk").agg(
        max_by(value_col, struct(*order_by)).alias("_last")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_values = chunk_summaries.select(
        *keys,
        "_chunk",
        last("_last", ignorenulls=True).over(preceding_window).alias("_earlier"),
    )
    filled = join_lookup(
        locally_filled, carry_over_values, [*keys, "_chunk"]
    ).withColumn(value_col, coalesce(value_col, "_earlier"))
    return filled.select(*df.columns)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows into chunks. The boundaries are sampled, so stage the result before reusing it."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_chunk", spark_partition_id()
    )


def _index_within_chunks(
    chunks: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    index_columns = {"_all": lit(0), "_seq": monotonically_increasing_id()}
    return chunks.sortWithinPartitions(*keys, *order_by).withColumns(index_columns)


def _apply_chunk_offsets(
    chunks: DataFrame, keys: Sequence[str], columns: Sequence[str], output_col: str
) -> DataFrame:
    """Convert per-chunk sequence numbers into zero-based indexes within each group."""
    group_keys = ["_all", *keys]
    chunk_sizes = chunks.groupBy(*group_keys, "_chunk").agg(
        count("*").alias("_rows"), F.min("_seq").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy("_chunk")
    ) - col("_rows")
    offsets = chunk_sizes.select(
        *keys, "_chunk", (rows_before - col("_first")).alias("_shift")
    )
    row_index = (col("_seq") + col("_shift")).alias(output_col)
    return join_lookup(chunks, offsets, [*keys, "_chunk"]).select(*columns, row_index)

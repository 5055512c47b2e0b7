"""Lookup joins that tolerate skewed join keys.

The lookup table is staged and its size estimated. If it is within the broadcast threshold, it is
broadcast. Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gagespark.distributed.staging import (
    staged,
    stage_with_aggregates,
    get_shuffle_parallelism,
)

# Session config key and default for the maximum size, in bytes, of a broadcast table.
BROADCAST_THRESHOLD_KEY = "spark.gagespark.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 16
# Salted keys are hash-partitioned and often collide. Using several salts per task evens out the load.
_SALTS_PER_TASK = 4


class LookupTable:
    """A staged lookup table with an estimated size, reusable across joins on `keys`."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        row_bytes = sum(
            map(_estimate_field_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES)
        )
        self.table, totals = stage_with_aggregates(table, size=F.sum(row_bytes))
        self.keys = list(keys)
        size_bytes = totals["size"] or 0
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= get_broadcast_threshold(table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", split_by: str | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, split_by)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes."""
    return int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD_BYTES))
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    split_by: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that is used only once."""
    return LookupTable(table, keys).join(df, how, split_by)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Stage `table` and add a broadcast hint if its estimated size is within the threshold."""
    lookup = LookupTable(table, [])
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a join because a window would send a whole group to one task."""
    df = staged(df)
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    split_by: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys: those with more rows in `df` than the average per task.

    There are fewer hot keys than tasks, and only their rows in `table` are replicated. A row's salt is
    derived from its `split_by` column, or else from its input partition ID, so it is stable across task
    retries. Null keys match nothing, but are salted like any other key.
    """
    key_counts, totals = stage_with_aggregates(
        df.groupBy(*keys).agg(count("*").alias("_rows")), all=F.sum("_rows")
    )
    rows_per_task = (totals["all"] or 1) / get_shuffle_parallelism(df.sparkSession)
    hot_key_salt_count = ceil(_SALTS_PER_TASK * col("_rows") / rows_per_task)
    hot_keys = key_counts.where(col("_rows") > rows_per_task).select(
        *keys, hot_key_salt_count
    )
    hot_keys = hot_keys.toDF(*[f"_hot_{key}" for key in keys], "_parts")
    matches_hot_key = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    salt_count = coalesce("_parts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), matches_hot_key, "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys.columns)
        )

    salted_df = with_salt(
        df, pmod(xxhash64(split_by) if split_by else spark_partition_id(), salt_count)
    )
    replicated_table = with_salt(table, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Estimate an upper bound on a field's memory size. A nested value takes at most eight times its JSON size."""
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return _FIELD_OVERHEAD_BYTES + 8 * zeroifnull(
            octet_length(to_json(field.name))
        ).cast("long")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return _FIELD_OVERHEAD_BYTES + zeroifnull(octet_length(field.name)).cast("long")
    return 8

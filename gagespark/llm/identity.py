"""Handling of null and duplicate ids, shared by the operators that identify rows by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gagespark.distributed.joins import LookupTable


def find_duplicate_ids(df: DataFrame, key: str) -> LookupTable:
    """Return the non-null values of `key` that occur in more than one row."""
    return LookupTable(
        df.select(key)
        .dropna()
        .groupBy(key)
        .count()
        .where(col("count") > 1)
        .select(key),
        [key],
    )


def deduplicate_by_id(
    df: DataFrame, key: str, *columns: str, repeated: LookupTable | None = None
) -> DataFrame:
    """Select `key` and `columns`, drop null keys, and keep the greatest row per key, ordered by `columns`.

    Duplicates are detected from the key column alone, so a table without duplicates is never shuffled. Pass
    precomputed duplicate keys as `repeated` to skip that scan.
    """
    df = df.select(key, *columns).where(col(key).isNotNull())
    repeated = repeated or find_duplicate_ids(df, key)
    if repeated.is_empty:
        return df
    deduplicated = (
        repeated.join(df, "left_semi")
        .groupBy(key)
        .agg(F.max(struct(*columns)).alias("_row"))
    )
    return repeated.join(df, "left_anti").unionByName(
        deduplicated.select(key, "_row.*")
    )

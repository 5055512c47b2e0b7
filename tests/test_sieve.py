"""Test that the bitmap semi-join is exact regardless of the hash collision rate."""

import pytest

from gagespark.distributed.sieve import bitmap_semi_join
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    "broadcast_bytes, is_shuffled",
    [(0, True), (600, True), (4000, False), (10**6, False)],
)
def test_bitmap_semi_join_matches_left_semi_join(
    spark, configure, broadcast_bytes, is_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.gagespark.broadcastBytes", str(broadcast_bytes))
    df = spark.range(6000).selectExpr(
        "id", "string(nullif(id % 1000, 9)) AS unit", "id % 3 AS run"
    )
    keys_df = df.where("id < 3000 AND id % 7 < 4").select("unit", "run")
    matched_df = bitmap_semi_join(df, keys_df)
    assert ("Exchange hashpartitioning" in get_physical_plan(matched_df)) == is_shuffled
    assert_same_rows(matched_df, df.join(keys_df, keys_df.columns, "left_semi"))

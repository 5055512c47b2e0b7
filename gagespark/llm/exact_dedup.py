"""Sort-based exact deduplication of texts, using only built-in Spark functions.

The normalised bytes are range-partitioned by sampled splitters, each range is sorted, and every text is compared
in full with its neighbour. Hashes are only used to balance the ranges, never to determine equality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lag,
    lit,
    pmod,
    replace,
    row_number,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged, get_shuffle_parallelism
from gagespark.llm.identity import deduplicate_by_id

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000
_SPLITTER_BYTES = 24


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    for character in ASCII_WHITESPACE:
        text = replace(text, lit(character), lit(""))
    return text


def find_exact_duplicates(
    docs: DataFrame, *, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return `keep_id`, `group_size`, `kept` and `text_sha256` (the digest of the compared content) per `doc_id`.

    Documents are duplicates if their `content` is equal, which defaults to `text` without whitespace. Each
    group keeps the document with the lowest `rank` (nulls first); on a tie, or without a rank, it keeps the
    smallest ID. Both arguments are expressions over `doc_id` and `text`. Null content is treated as empty,
    and texts are compared in full regardless of length. Rows with a null ID are dropped, and rows that share
    an ID are counted once.

    Skewed groups are safe: a large group is spread over multiple ranges, and the partial results are merged.
    """
    content = remove_whitespace(col("text")) if content is None else content
    rows = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id",
        struct((lit(0) if rank is None else rank).alias("rank"), "doc_id").alias(
            "claim"
        ),
        coalesce(content, lit("")).cast("binary").alias("content"),
    )
    runs_df = staged(_number_duplicate_runs(_partition_by_splitters(rows)))
    merged_df = join_lookup(
        runs_df, _merge_boundary_runs(runs_df), ["range", "run"], "left"
    )
    keep_id = coalesce("group_claim", "run_claim")["doc_id"]
    return merged_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def _partition_by_splitters(rows: DataFrame) -> DataFrame:
    """Partition by `range`, and flag as `cut` the rows whose duplicates may span a partition boundary.

    Splitters must stay short regardless of text length. The sort key (`place`) therefore consists of a content
    prefix, a hash of the full content, and a hash of the ID as a salt to spread duplicates.
    """
    prefix = F.hex(substring("content", 1, _SPLITTER_BYTES))
    rows = rows.withColumn(
        "place",
        concat_ws(" ", prefix, F.hex(xxhash64("content")), F.hex(F.hash("doc_id"))),
    )
    splitters = _sample_splitters(rows)
    ranged_df = rows.withColumn(
        "range", _count_splitters_below(splitters, col("place"))
    )
    range_bounds = [
        get(_to_array_literal(splitters), col("range") + offset) for offset in (-1, 0)
    ]
    on_boundary = _strip_id_suffix(col("place")).isin(
        *map(_strip_id_suffix, range_bounds)
    )
    ranged_df = ranged_df.select(
        "range", "doc_id", "claim", "content", on_boundary.alias("cut")
    )
    return ranged_df.repartitionById(len(splitters) + 1, "range")


def _strip_id_suffix(place: Column) -> Column:
    return substring_index(place, " ", 2)


def _sample_splitters(rows: DataFrame) -> list[str]:
    """Pick evenly spaced sort keys from a bounded sample. The result is deterministic across retries."""
    n_ranges = get_shuffle_parallelism(rows.sparkSession)
    sample_modulus = 1 + rows.count() // min(
        _SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES
    )
    sample_df = rows.where(pmod(xxhash64("doc_id"), sample_modulus) == 0).select(
        "place"
    )
    sort_keys = sorted(sample_df.toArrow()["place"].to_pylist())
    return sorted(
        {
            sort_keys[len(sort_keys) * i // n_ranges]
            for i in range(1, n_ranges)
            if sort_keys
        }
    )


def _to_array_literal(values: list[str]) -> Column:
    return split(lit(",".join(values) or None).cast("string"), ",")


def _count_splitters_below(splitters: list[str], place: Column) -> Column:
    """Count the splitters less than the sort key `place` using binary search."""
    steps = [2**power for power in range(len(splitters).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_to_array_literal(splitters), count + step - 1) < place, count + step
        ).otherwise(count)

    return aggregate(lit(steps), lit(0), advance)


def _number_duplicate_runs(ranged_df: DataFrame) -> DataFrame:
    """Sort each range and number its runs of equal content. Only the first row of a boundary run keeps `content`."""
    content_window = Window.partitionBy("range").orderBy("content", "claim")
    flagged_df = ranged_df.withColumns(
        {
            "opens": ~col("content").eqNullSafe(lag("content").over(content_window)),
            "position": row_number().over(content_window),
        }
    )
    hashed_df = flagged_df.withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("opens") & col("cut"), col("content")),
        }
    )
    numbered_df = hashed_df.withColumn(
        "run", count_if("opens").over(Window.partitionBy("range").orderBy("position"))
    )
    run_window = Window.partitionBy("range", "run")
    return numbered_df.select(
        "range",
        "run",
        "doc_id",
        "text_sha256",
        "content",
        F.min("claim").over(run_window).alias("run_claim"),
        F.count("*").over(run_window).alias("run_size"),
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Return the group-wide minimum rank key and size for each boundary run. A group has one such row per range."""
    group_window = Window.partitionBy("content")
    return runs_df.where(col("content").isNotNull()).select(
        "range",
        "run",
        F.min("run_claim").over(group_window).alias("group_claim"),
        F.sum("run_size").over(group_window).alias("group_size"),
    )

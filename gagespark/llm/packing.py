"""Pack document pieces into training sequences using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Under best fit, pieces of equal
length are interchangeable, as are consecutive sequences with equal free space. A global packing plan can
therefore be computed from the histogram of piece lengths, in time that depends only on the capacity.
Spark then ranks the pieces within each length and maps each rank to a sequence and offset.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.ordering import with_row_index
from gagespark.distributed.staging import staged, stage_as_parquet
from gagespark.llm.sorted_arrays import count_less_or_equal

SEQUENCE_TOKENS = 2048

_PIECE_KEYS = ["doc_id", "piece"]


class PlacementRun(NamedTuple):
    """Placement of consecutively ranked pieces of one `length`, starting at `first_rank`.

    Each sequence from `first_sequence` onward receives up to `each` pieces, starting at offset `used`.
    """

    length: int
    first_rank: int
    first_sequence: int
    each: int
    used: int


class OpenSequences:
    """Ranges of open sequences grouped by free space, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self.n_leaves = 1 << capacity.bit_length()
        self.greatest = [0] * (2 * self.n_leaves)
        self.by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            heapq.heappush(self.by_room[free_space], (sequences.start, sequences.stop))
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the first range with the least free space that fits `length`, and return it with its free space."""
        if self.greatest[1] < length:
            return None
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.greatest[2 * node] < length)
        free_space = node - self.n_leaves
        sequences = range(*heapq.heappop(self.by_room[free_space]))
        self._refresh(free_space)
        return sequences, free_space

    def _refresh(self, free_space: int) -> None:
        node = self.n_leaves + free_space
        value = free_space if self.by_room[free_space] else 0
        while node and self.greatest[node] != value:
            self.greatest[node] = value
            node, value = node // 2, max(value, self.greatest[node ^ 1])


def pack_best_fit(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Iterator[PlacementRun]:
    """Yield best-fit placements for `(length, count)` pairs in order, opening new sequences when none fits.

    Ties go to the lowest sequence id. That sequence remains the best fit as long as it can hold another piece.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length, count in length_counts:
        rank = 0
        while rank < count:
            new_sequences = range(
                n_sequences, n_sequences - (rank - count) // (capacity // length)
            )
            sequences, free_space = open_sequences.take_tightest(length) or (
                new_sequences,
                capacity,
            )
            n_sequences = max(n_sequences, sequences.stop)
            per_sequence = free_space // length
            yield PlacementRun(
                length, rank, sequences.start, per_sequence, capacity - free_space
            )
            n_placed = min(count - rank, per_sequence * len(sequences))
            n_filled = n_placed // per_sequence
            n_used = -(-n_placed // per_sequence)
            open_sequences.add(sequences[:n_filled], free_space - per_sequence * length)
            open_sequences.add(
                sequences[n_filled:n_used],
                free_space - n_placed % per_sequence * length,
            )
            open_sequences.add(sequences[n_used:], free_space)
            rank += n_placed


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based `sequence_id` and a contiguous `offset` within it, overwriting any such columns.

    Pieces are keyed by `doc_id` and `piece`, and have a `length`. At any scale the result matches a single
    global best-fit pass, ordered by descending length and then by key, so it is independent of input order
    and partitioning. Only keys and lengths are sorted.

    Pieces with a null key, a null length or a length outside 1 to `capacity` get a null placement.
    Duplicate rows of a piece share one placement. Empty input returns an empty result.
    """
    pieces = stage_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    lengths = (
        pieces.select(*_PIECE_KEYS, "length")
        .dropna()
        .where(col("length").between(1, capacity))
    )
    lengths = staged(
        lengths.groupBy(*_PIECE_KEYS).agg(F.max("length").cast("long").alias("length"))
    )
    runs = list(
        pack_best_fit(
            sorted(lengths.groupBy("length").count().collect(), reverse=True), capacity
        )
    )

    plan = pa.Table.from_pylist(
        [run._asdict() for run in runs],
        pa.schema(dict.fromkeys(PlacementRun._fields, pa.int64())),
    )
    sorted_runs = sort_array(collect_list(struct(*PlacementRun._fields)))
    runs_by_length = (
        pieces.sparkSession.createDataFrame(plan)
        .groupBy("length")
        .agg(sorted_runs.alias("runs"))
    )
    runs_by_length = runs_by_length.withColumn("first_ranks", col("runs.first_rank"))
    ranked = join_lookup(
        with_row_index(lengths, ["length"], _PIECE_KEYS, "rank"),
        runs_by_length,
        ["length"],
        split_by="rank",
    )

    run = col("run")
    rank_in_run = col("rank") - col("run.first_rank")
    matching_run = get(
        "runs", count_less_or_equal(col("first_ranks"), col("rank"), len(runs)) - 1
    )
    placements = ranked.withColumn("run", matching_run).select(
        *_PIECE_KEYS,
        (run["first_sequence"] + floor(rank_in_run / run["each"])).alias("sequence_id"),
        (run["used"] + rank_in_run % run["each"] * col("length")).alias("offset"),
    )
    return pieces.join(placements, _PIECE_KEYS, "left")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated binary `ids` and its `pieces` sorted by offset."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", *_PIECE_KEYS, "length", "ids"))
    )
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )

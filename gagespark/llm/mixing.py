"""Corpus sampling that matches target token shares across several dimensions at once.

Spark sums the tokens per cell, such as a combination of source, language and topic. The per-cell sampling rates
are fitted to the target marginals by raking, and each document is then sampled at its cell's rate.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import staged
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.raking import MEMORY_BYTES, TOLERANCE, Raking, Target

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling results, and the largest expected marginal error as a fraction of the budget."""

    documents: DataFrame
    worst_gap: float

    @property
    def converged(self) -> bool:
        return self.worst_gap <= TOLERANCE


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    *,
    budget_share: float,
    max_rate: float = 1.0,
    seed: int = 0,
    memory_bytes: int = MEMORY_BYTES,
) -> Mixture:
    """Sample `budget_share` of the total `n_tokens`, matching the shares that `targets` specifies per column.

    For each `doc_id`, the result has the target columns, the calibrated `rate` and the number of `copies` sampled.
    A rate of up to 1 is the probability of one copy; a higher `max_rate` allows scarce documents to be upsampled.
    Random draws depend only on the id and `seed`. Infeasible targets are approximated, with the last target
    taking precedence, and are reported in a warning and in the result. The number of categories is unbounded:
    if the cells exceed `memory_bytes`, raking runs on the cluster.

    Null is treated as its own category. A null or negative token count is treated as 0, and the document is
    still sampled at its cell's rate. Rows with a null id are dropped, and rows are deduplicated by id.
    Empty input produces empty output.
    """
    dimensions = list(targets)
    df = deduplicate_by_id(docs, "doc_id", *dimensions, "n_tokens")
    df = staged(
        df.withColumn("n_tokens", greatest(col("n_tokens").cast("long"), lit(0)))
    )
    cell = struct(*dimensions)
    cells = (
        df.groupBy(*dimensions)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(cell.alias("cell"), "n_tokens")
    )
    rates, worst_gap = Raking(targets, budget_share, max_rate).fit(cells, memory_bytes)

    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) / 2**52
    sampled = join_lookup(
        df.withColumn("_cell", cell), rates.toDF("_cell", "rate"), ["_cell"]
    ).select(
        *df.columns,
        "rate",
        (floor("rate") + (uniform_draw < col("rate") % 1).cast("long")).alias("copies"),
    )
    mixture = Mixture(sampled, worst_gap)
    if not mixture.converged:
        _logger.warning(
            "the corpus cannot meet all targets: one is off by %.2g%% of the budget",
            100 * worst_gap,
        )
    return mixture

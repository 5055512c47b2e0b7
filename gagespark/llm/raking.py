"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates to token marginals.

A sweep scales the rates of every category, one dimension after the other, so that it draws the tokens
wanted of it. Sweeps repeat until the rates settle. A table of few cells is swept in memory. A larger one,
as when every web host is a source, is swept by aggregates and joins, with the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    octet_length,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import IterationCheckpoint, stage_with_aggregates

# A table of cells up to this size is swept in memory.
MEMORY_BYTES = 64 * 2**20
MAX_SWEEPS = 2000
# The marginals are met when none is off by more than this share of the budget.
TOLERANCE = 1e-7

# The rates have settled when a sweep moves no more than this share of the budget.
_CONVERGENCE_THRESHOLD = 1e-3 * TOLERANCE


@dataclass(frozen=True)
class Target:
    """The wanted shares of one dimension.

    Categories named in `shares` get what is stated. The others divide the rest in proportion to their
    tokens raised to `exponent`: 1 keeps their proportions and 0 makes them equal. A share that no
    category with tokens can take is spread over those that have one.
    """

    shares: Mapping[object, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + TOLERANCE
        ):
            raise ValueError("shares must not be negative or add up to more than 1")

    @property
    def rest(self) -> float:
        """The share of all categories that are not named."""
        return max(0.0, 1 - sum(self.shares.values()))

    def resolve(self, categories: Sequence[object], tokens: np.ndarray) -> np.ndarray:
        """The share of each category, given the tokens that it has."""
        named = np.array([category in self.shares for category in categories], bool)
        stated = np.array(
            [self.shares.get(category, 0.0) for category in categories]
        ) * (tokens > 0)
        weights = np.where(
            named | (tokens == 0), 0.0, np.maximum(tokens, 1.0) ** self.exponent
        )
        shares = stated + self.rest * _safe_divide(weights, weights.sum())
        return _safe_divide(shares, shares.sum())

    def resolve_table(
        self, categories: DataFrame, category: Column, tokens: Column
    ) -> DataFrame:
        """The same for a table with one row per category, to which it adds `share`."""
        named = [
            when(category.eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        ]
        stated = coalesce(*named, lit(None).cast("double"))
        weight = zeroifnull(when(stated.isNull() & (tokens > 0), tokens**self.exponent))
        stated = zeroifnull(when(tokens > 0, stated))
        categories, totals = stage_with_aggregates(
            categories, stated=F.sum(stated), weight=F.sum(weight)
        )
        per_weight = self.rest / totals["weight"] if totals["weight"] else 0.0
        all_shares = totals["stated"] + per_weight * totals["weight"]
        return categories.withColumn(
            "share", (stated + per_weight * weight) / (all_shares or 1.0)
        )


@dataclass(frozen=True)
class Raking:
    """A fit that draws `budget_share` of all tokens, with each dimension's shares as its target gives them."""

    targets: Mapping[str, Target]
    budget_share: float
    max_rate: float = 1.0

    def fit(
        self, cells: DataFrame, memory_bytes: int = MEMORY_BYTES
    ) -> tuple[DataFrame, float]:
        """Each `cell` with its `rate`, and by what share of the budget the worst marginal is still off.

        `cells` has one row per `cell`, a struct of the dimensions, with its `n_tokens`. A rate is a product
        of one factor per dimension, cut off at `max_rate`.
        """
        cell_bytes = octet_length(
            to_json(struct("cell", "n_tokens"), {"ignoreNullFields": "false"})
        )
        cells, totals = stage_with_aggregates(
            cells, size=F.sum(cell_bytes), tokens=F.sum("n_tokens")
        )
        budget = self.budget_share * (totals["tokens"] or 0)
        if budget == 0:
            return (
                cells.select(
                    "cell",
                    lit(float(min(self.budget_share, self.max_rate))).alias("rate"),
                ),
                0.0,
            )
        sweep = (
            self._sweep_in_memory
            if totals["size"] <= memory_bytes
            else self._sweep_on_cluster
        )
        rates, worst_gap = sweep(cells, budget)
        return rates, float(worst_gap / budget)

    def _sweep_in_memory(
        self, cells: DataFrame, budget: float
    ) -> tuple[DataFrame, float]:
        table = (
            cells.select("cell.*", "n_tokens")
            .toArrow()
            .sort_by([(name, "ascending") for name in self.targets])
        )
        tokens = table["n_tokens"].to_numpy().astype(float)
        rates = np.full(len(tokens), float(self.budget_share))
        marginals = []
        for name, target in self.targets.items():
            coded = pc.dictionary_encode(
                table[name].combine_chunks(), null_encoding="encode"
            )
            category = coded.indices.to_numpy()
            available = np.bincount(category, tokens)
            marginals.append(
                (
                    category,
                    budget * target.resolve(coded.dictionary.to_pylist(), available),
                    available,
                )
            )

        def drawn(category: np.ndarray) -> np.ndarray:
            return np.bincount(category, tokens * np.minimum(rates, self.max_rate))

        for _ in range(MAX_SWEEPS):
            before = np.minimum(rates, self.max_rate)
            for category, wanted, available in marginals:
                factors = np.where(
                    available > 0, _safe_divide(wanted, drawn(category)), 1.0
                )
                rates = np.minimum(rates * factors[category], self.max_rate / TOLERANCE)
            if (
                tokens @ np.abs(np.minimum(rates, self.max_rate) - before)
                <= _CONVERGENCE_THRESHOLD * budget
            ):
                break
        worst_gap = max(
            np.abs(drawn(category) - wanted).max() for category, wanted, _ in marginals
        )
        table = table.append_column("rate", pa.array(np.minimum(rates, self.max_rate)))
        fitted = cells.sparkSession.createDataFrame(table)
        return fitted.select(struct(*self.targets).alias("cell"), "rate"), worst_gap

    def _sweep_on_cluster(
        self, cells: DataFrame, budget: float
    ) -> tuple[DataFrame, float]:
        tokens = col("n_tokens")
        rate = least("rate", lit(float(self.max_rate)))
        wanted = budget * col("share")
        factor = (
            when(tokens > 0, zeroifnull(try_divide(wanted, "drawn")))
            .otherwise(1.0)
            .alias("factor")
        )
        scaled = least(
            col("rate") * col("factor"), lit(self.max_rate / TOLERANCE)
        ).alias("rate")
        marginals = {
            name: target.resolve_table(
                _sum_by_category(cells, name, n_tokens=tokens),
                col("category.name"),
                tokens,
            )
            for name, target in self.targets.items()
        }

        def drawn(name: str) -> DataFrame:
            return _sum_by_category(cells, name, drawn=tokens * rate).join(
                marginals[name], "category"
            )

        swept = IterationCheckpoint("raked_cells")
        cells = cells.withColumn("rate", lit(float(self.budget_share)))
        for _ in range(MAX_SWEEPS):
            cells = cells.withColumn("before", rate)
            for name in self.targets:
                factors = drawn(name).select("category", factor)
                joined = join_lookup(
                    cells.select("*", _category_join_key(name)), factors, ["category"]
                )
                cells = swept.replace(
                    joined.select("cell", "n_tokens", "before", scaled)
                )
            if (
                cells.select(F.sum(tokens * F.abs(rate - col("before")))).first()[0]
                <= _CONVERGENCE_THRESHOLD * budget
            ):
                break
        worst_gap = max(
            drawn(name).select(F.max(F.abs(col("drawn") - wanted))).first()[0]
            for name in self.targets
        )
        return cells.select("cell", rate.alias("rate")), worst_gap


def _category_join_key(dimension: str) -> Column:
    """A cell's category in one dimension, in a struct so that null joins like any other."""
    return struct(col("cell")[dimension].alias("name")).alias("category")


def _sum_by_category(cells: DataFrame, dimension: str, **amounts: Column) -> DataFrame:
    return cells.groupBy(_category_join_key(dimension)).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )

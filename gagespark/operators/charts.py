"""Build the DataFrames for each parameter's scatter plot and histogram."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    nullifzero,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from gagespark.distributed.joins import LookupTable
from gagespark.distributed.ordering import index_distinct_values, get_top_n_per_group
from gagespark.distributed.sizing import (
    repartition_if_needed,
    is_large_input,
    estimate_num_partitions,
)
from gagespark.distributed.staging import stage_compressed, staged
from gagespark.functions.numbers import normalize_limits
from gagespark.functions.text import file_stem
from gagespark.settings import BIN_FRACTION, CHART_MARGIN

ZONES = ("below", "in", "above")

# Columns that charts require in addition to their keys.
ROW_COLUMNS = (
    "row_ord",
    "serial",
    "test_id",
    "test_time",
    "description",
    "value",
    "lower_limit",
    "upper_limit",
)

# Maximum number of in-window points per parameter in a downsampled scatter plot.
SAMPLE_POINTS = 200


class Charts:
    """Chart data for a study, one chart per parameter and `scope`, built from its parsed retained rows.

    Unlike the summary, charts include every row with a parameter name, regardless of comparator or
    description. Limits and description come from the first row that has them, ordered by serial and
    then newest first. The rows are read several times, so they are staged in compressed form unless
    `stored` indicates that they are already materialized. Pass `n_rows`, if known, to avoid a count.
    """

    def __init__(
        self,
        parsed_df: DataFrame,
        scope: Sequence[str] = (),
        bin_fraction: float = BIN_FRACTION,
        stored: bool = False,
        n_rows: int | None = None,
    ):
        self.keys = [*scope, "parameter_name"]
        self.bin_fraction = bin_fraction
        named_df = parsed_df.where(col("parameter_name") != "")
        rows_df = named_df.select(*self.keys, *ROW_COLUMNS)
        self.rows = rows_df if stored else stage_compressed(rows_df, "chart_rows")
        self._n_rows = n_rows
        self._kept_counts: DataFrame | None = None

    @cached_property
    def n_tasks(self) -> int:
        """The number of partitions needed to sort or group all rows."""
        return estimate_num_partitions(
            self.rows.sparkSession,
            self.rows.count() if self._n_rows is None else self._n_rows,
        )

    @cached_property
    def windows(self) -> LookupTable:
        """The display window of each chart with limits. `n_bins` and `bin_width` are null if the limits are equal.

        The order of floating-point operations affects the result: rounding gives 25 bins for limits
        0 and 1, but 24 for limits 0 and 10.
        """
        span = col("y_max") - col("y_min")
        target_width = (col("upper_limit") - col("lower_limit")) * self.bin_fraction
        n_bins = nullifzero(ceil(try_divide(span, target_width)).try_cast("int"))
        windows_df = with_chart_window(self._first_limits()).withColumns(
            {"n_bins": n_bins, "bin_width": span / n_bins}
        )
        return LookupTable(windows_df, self.keys)

    @cached_property
    def axis(self) -> DataFrame:
        """Each unit's position `x_pos` on the x-axis of each scatter plot."""
        return serial_axis(self.rows, self.keys, self.n_tasks)

    def keep_counts(self) -> None:
        """Materialize the value counts so that the histogram, catalog and overview share a single scan.

        Otherwise each runs its own scan for only the counts it needs, which is preferable if only one is used.
        """
        if self._kept_counts is None:
            self._kept_counts = staged(self._count_values())

    def where(self, condition: Column) -> "Charts":
        """Return the charts whose keys match `condition`."""
        return Charts(
            self.rows.where(condition), self.keys[:-1], self.bin_fraction, stored=True
        )

    def specs(self) -> DataFrame:
        """Return each chart's description and original limits, which are null if it has none."""
        return self._descriptions().join(self._first_limits(), self.keys, "left")

    def inverted_limits(self) -> DataFrame:
        """Return the charts whose lower limit exceeds their upper limit, with the original limits."""
        swapped_df = self.windows.table.where("inverted").select(
            *self.keys, "upper_limit", "lower_limit"
        )
        return swapped_df.toDF(*self.keys, "lower_limit", "upper_limit")

    def zoned_rows(self) -> DataFrame:
        """Return the rows with their display window and `zone`, which is null if the value or window is missing."""
        value = col("value")
        zone = (
            when(value < col("y_min"), "below")
            .when(value <= col("y_max"), "in")
            .when(value > col("y_max"), "above")
        )
        return self.windows.join(
            self.rows.drop("lower_limit", "upper_limit"), "left"
        ).withColumn("zone", zone)

    def scatter_points(self) -> DataFrame:
        """Return every numeric reading with its unit's x position and its zone."""
        join_keys = [*self.keys, "serial"]
        points_df = repartition_if_needed(
            self.zoned_rows().where(isnotnull("value")), self.n_tasks, *join_keys
        )
        joined_df = points_df.join(
            repartition_if_needed(self.axis, self.n_tasks, *join_keys), join_keys
        )
        return joined_df.select(
            "row_ord", *join_keys, "test_id", "x_pos", "value", "zone"
        )

    def scatter_sample(
        self, sample_size: int = SAMPLE_POINTS, seed: int = 0
    ) -> DataFrame:
        """Downsample each scatter plot to all off-chart points plus a uniform sample of `sample_size` others.

        A point's `weight` is the number of points it represents. Sampling selects the smallest
        hashes of the row numbers, so it is deterministic.
        """
        points_df = (
            self.zoned_rows()
            .where(isnotnull("value"))
            .select("row_ord", *self.keys, "serial", "value", "zone")
        )
        is_off_chart = coalesce(col("zone") != "in", lit(False))
        on_chart_df = points_df.where(~is_off_chart)
        weights_df = on_chart_df.groupBy(*self.keys).agg(
            greatest(count("*") / sample_size, lit(1.0)).alias("weight")
        )
        sampled_df = get_top_n_per_group(
            on_chart_df,
            self.keys,
            [xxhash64("row_ord", lit(seed)), "row_ord"],
            sample_size,
        )
        weighted_df = sampled_df.join(weights_df, self.keys).drop("rank")
        return (
            points_df.where(is_off_chart)
            .withColumn("weight", lit(1.0))
            .unionByName(weighted_df)
        )

    def overflow_counts(self) -> DataFrame:
        """Count the values below, in and above the display window per chart and unit."""
        return self.zoned_rows().groupBy(*self.keys, "serial").agg(*_zone_counts())

    def bins(self) -> DataFrame:
        """Return the equal-width bins covering each window, indexed from 0. Equal limits produce no bins."""
        index = col("bin")
        bins_df = self.windows.table.withColumn(
            "bin", explode(sequence(lit(0), col("n_bins") - 1))
        )
        return bins_df.select(
            *self.keys,
            "bin",
            _bin_edge(index).alias("bin_lo"),
            _bin_edge(index + 1).alias("bin_hi"),
        )

    def histogram(self) -> DataFrame:
        """Return the `frequency` of every bin for charts with at least one value.

        Bins include their lower edge, and the last bin also includes its upper edge. Off-chart values are excluded.
        """
        if self._kept_counts is None:
            grouped = (
                self.zoned_rows()
                .where(_has_bin())
                .groupBy(*self.keys, _bin_index(col("value")).alias("bin"))
            )
            counts_df = grouped.agg(count("*").alias("n_values"))
        else:
            counts_df = self._kept_counts.where(isnotnull("bin"))
        counts_by_bin = map_from_entries(collect_list(struct("bin", "n_values")))
        frequencies_df = counts_df.groupBy(*self.keys).agg(
            counts_by_bin.alias("by_bin")
        )
        frequency = zeroifnull(try_element_at("by_bin", "bin"))
        return (
            frequencies_df.join(self.bins(), self.keys)
            .withColumn("frequency", frequency)
            .drop("by_bin")
        )

    def catalog(self) -> DataFrame:
        """Return one row per chart with its title, sanitized file stem and value count."""
        name = col("parameter_name")
        description = col("description")
        if self._kept_counts is None:
            counts_df = self.rows.groupBy(*self.keys).agg(
                count("value").alias("n_values")
            )
        else:
            counts_df = self._kept_counts.groupBy(*self.keys).agg(
                _sum_or_zero("n_values").alias("n_values")
            )
        return counts_df.join(self._descriptions(), self.keys).select(
            *self.keys,
            format_string("Scatter Plot for %s - %s", name, description).alias("title"),
            file_stem(format_string("%s_%s.png", name, description)).alias("file_stem"),
            "n_values",
            (col("n_values") > 0).alias("has_data"),
        )

    def overview(self) -> DataFrame:
        """Return one row per chart with its display window, unit count, value counts by zone and bin count."""
        bin_counts_df = (
            self._count_values() if self._kept_counts is None else self._kept_counts
        )
        n_values = _sum_or_zero("n_values")
        unit_counts_df = self.axis.groupBy(*self.keys).agg(
            count("*").alias("n_serials")
        )
        group_cols = [*self.keys, "y_min", "y_max"]
        counts_df = bin_counts_df.groupBy(*group_cols).agg(
            n_values.alias("n_values"),
            *[_sum_or_zero(f"n_{zone}").alias(f"n_{zone}") for zone in ZONES],
            zeroifnull(when(n_values > 0, F.max("n_bins"))).alias("n_bins"),
        )
        return counts_df.join(unit_counts_df, self.keys).select(
            *group_cols, "n_serials", *counts_df.drop(*group_cols).columns
        )

    def _count_values(self) -> DataFrame:
        """Return the window and total and per-zone counts by chart and `bin` (null if there is no value or no bins)."""
        window_aggs = [
            any_value(name).alias(name) for name in ("y_min", "y_max", "n_bins")
        ]
        grouped = self.zoned_rows().groupBy(
            *self.keys, when(_has_bin(), _bin_index(col("value"))).alias("bin")
        )
        return grouped.agg(
            *window_aggs, count("value").alias("n_values"), *_zone_counts()
        )

    def _first_rows(self, df: DataFrame, *order_by: Column) -> DataFrame:
        return get_top_n_per_group(
            df, self.keys, [*order_by, "serial", desc("test_time"), desc("row_ord")], 1
        )

    def _first_limits(self) -> DataFrame:
        with_limits_df = self.rows.where(
            isnotnull("lower_limit") & isnotnull("upper_limit")
        )
        return self._first_rows(with_limits_df).select(
            *self.keys, "lower_limit", "upper_limit"
        )

    def _descriptions(self) -> DataFrame:
        return self._first_rows(self.rows, col("description") == "").select(
            *self.keys, "description"
        )


def with_chart_window(specs_df: DataFrame) -> DataFrame:
    """Normalize the limit order, flag `inverted` limits, and add the display window bounds `y_min` and `y_max`."""
    lower = col("lower_limit")
    upper = col("upper_limit")
    margin = (upper - lower) * CHART_MARGIN
    return specs_df.withColumns(
        {**normalize_limits(), "inverted": lower > upper}
    ).withColumns({"y_min": lower - margin, "y_max": upper + margin})


def serial_axis(
    retained_df: DataFrame,
    keys: Sequence[str] = ("parameter_name",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Assign each unit its position `x_pos` among a chart's serials, including units with no value.

    Large inputs are first staged in compressed form and counted, unless `num_partitions` is provided.
    """
    units_df = retained_df.where(col("parameter_name") != "").select(*keys, "serial")
    if num_partitions is None and is_large_input(units_df):
        units_df = stage_compressed(units_df, "chart_units")
        num_partitions = estimate_num_partitions(
            units_df.sparkSession, units_df.count()
        )
    return index_distinct_values(units_df, keys, "serial", "x_pos", num_partitions or 1)


def _zone_counts() -> list[Column]:
    return [count_if(col("zone") == zone).alias(f"n_{zone}") for zone in ZONES]


def _sum_or_zero(col_name: str) -> Column:
    return zeroifnull(F.sum(col_name))


def _has_bin() -> Column:
    return isnotnull("value") & isnotnull("n_bins")


def _bin_edge(index: Column) -> Column:
    inner_edge = index * col("bin_width") + col("y_min")
    return when(index < col("n_bins"), inner_edge).otherwise(col("y_max"))


def _bin_index(value: Column) -> Column:
    """Return the bin index of a value, or -1 if it is outside the display window.

    Division gives the index except within rounding error of an edge, where the fallback counts the edges instead.
    """
    estimate = floor(try_divide(value - col("y_min"), col("bin_width")))
    bins_at_or_below = F.filter(
        sequence(lit(0), col("n_bins") - 1), lambda index: _bin_edge(index) <= value
    )
    return (
        when(~value.between(col("y_min"), col("y_max")), -1)
        .when(
            (_bin_edge(estimate) <= value) & (value < _bin_edge(estimate + 1)), estimate
        )
        .otherwise(size(bins_at_or_below) - 1)
        .cast("int")
    )

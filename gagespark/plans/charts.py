"""Queries that build chart tables from the flat log."""

from pyspark.sql import DataFrame, SparkSession

from gagespark.jobs.distribution import analyse_distributions
from gagespark.jobs.study import write_filtered
from gagespark.operators import charts, drawing
from gagespark.operators.validation import parse_numbers
from gagespark.plans.inputs import read_retained_rows
from gagespark.sources.folders import new_temp_path


def distribution_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the filtered CSV, build charts from that file only, and return an overview of each parameter."""
    output = output or new_temp_path(spark, "distribution_analysis")
    return analyse_distributions(
        spark, write_filtered(read_retained_rows(spark, data_dir), output), output
    )


def parameter_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's chart description and limits, taken from its first rows."""
    return _build_charts(spark, data_dir).specs()


def limit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's description, ordered limits and padded chart window."""
    return charts.with_chart_window(parameter_specs(spark, data_dir))


def serial_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's position on each parameter's scatter plot axis."""
    return charts.serial_axis(read_retained_rows(spark, data_dir))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric reading with its axis position, labelled as below, within or above the chart window."""
    return _build_charts(spark, data_dir).scatter_points()


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scatter plot for rendering, keeping all points outside the chart window."""
    return _build_charts(spark, data_dir).scatter_sample()


def overflow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings below and above the chart window, per parameter and unit."""
    return _build_charts(spark, data_dir).overflow_counts()


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin edges across each parameter's chart window, even if it has no values."""
    return _build_charts(spark, data_dir).bins()


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each parameter's readings per bin, with a bin width of 5% of the tolerance."""
    return _build_charts(spark, data_dir).histogram()


def chart_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the study's charts with their titles, sanitised file names and whether they have data."""
    return _build_charts(spark, data_dir).catalog()


def chart_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each parameter's scatter plot and histogram as SVG, using all of its readings."""
    return drawing.chart_images(_build_charts(spark, data_dir))


def _build_charts(spark: SparkSession, data_dir: str) -> charts.Charts:
    return charts.Charts(parse_numbers(read_retained_rows(spark, data_dir)))

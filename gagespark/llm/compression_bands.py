"""Estimate the expected range of compression ratios for a text of a given length.

Repetitive text compresses far better than prose, and encoded or random text far worse. Short prose
also compresses worse than long prose, so each length class has its own band. Bands are centred on
the corpus median, which is robust to outliers as long as they are a minority.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, log2, nullif, try_divide

# Lengths are bucketed in steps of 0.5 on a log2 scale, up to the maximum text size of 2 GiB.
NUM_LENGTH_CLASSES = 62
# Ratios are binned in steps of about 0.5%.
STEPS_PER_OCTAVE = 128

# Approximate Zstandard compression ratios of Latin-script prose, keyed by length in bytes.
_PROSE_RATIOS = {
    16: 1.55,
    64: 1.05,
    128: 0.8,
    256: 0.68,
    1024: 0.55,
    4096: 0.46,
    16384: 0.41,
    131072: 0.37,
}
# Spread of those ratios in either direction, on a log2 scale.
_PROSE_DISPERSION = 0.08
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE = 1.4826


@dataclass(frozen=True)
class BandSettings:
    """Settings that control the width of the bands."""

    # Half-width of a band around the median, in robust standard deviations of the log ratio.
    deviations: float = 5.0
    # Lower and upper limits on that half-width, as multiplicative factors.
    least_factor: float = 1.1
    greatest_factor: float = 1.6
    # Pseudo-observations of typical prose added to each class, so that a single text cannot set its own baseline.
    prior_texts: int = 10


@dataclass(frozen=True)
class CompressionBands:
    """The `lowest` and `highest` expected compression ratio for each length class."""

    lowest: tuple[float, ...]
    highest: tuple[float, ...]

    def side(self, n_bytes: Column, compressed_bytes: Column) -> Column:
        """Return -1 if the compression ratio is below its band, 1 if above, 0 if within, or null for empty text."""
        ratio = try_divide(compressed_bytes, n_bytes)
        length_class = _length_class(n_bytes)
        lower, upper = (
            get(lit(np.array(bounds)), length_class)
            for bounds in (self.lowest, self.highest)
        )
        return (ratio > upper).cast("int") - (ratio < lower).cast("int")


def fit_bands(
    sizes_df: DataFrame, settings: BandSettings = BandSettings()
) -> CompressionBands:
    """Fit bands to the `n_bytes` and `compressed` columns. Empty input yields the bands of typical prose.

    Spark aggregates the rows into a histogram, whose size is bounded by the number of length classes and ratio bins.
    """
    ratio_bin = F.round(STEPS_PER_OCTAVE * log2(try_divide("compressed", "n_bytes")))
    histogram = (
        sizes_df.groupBy(
            _length_class(col("n_bytes")).alias("class"), ratio_bin.alias("step")
        )
        .count()
        .dropna()
        .toArrow()
    )
    classes, ratio_bins, counts = (column.to_numpy() for column in histogram.columns)

    midpoints = (np.arange(NUM_LENGTH_CLASSES) + 0.5) / 2
    prior_log_ratios = np.interp(
        midpoints, np.log2(list(_PROSE_RATIOS)), np.log2(list(_PROSE_RATIOS.values()))
    )
    prior_offsets = np.linspace(
        -_PROSE_DISPERSION, _PROSE_DISPERSION, settings.prior_texts
    )
    bounds = []
    for length_class, prior in enumerate(prior_log_ratios):
        log_ratios = np.append(
            ratio_bins[classes == length_class] / STEPS_PER_OCTAVE,
            prior + prior_offsets,
        )
        weights = np.append(
            counts[classes == length_class], np.ones_like(prior_offsets)
        )
        median = _weighted_median(log_ratios, weights)
        half_width = (
            settings.deviations
            * _MAD_SCALE
            * _weighted_median(np.abs(log_ratios - median), weights)
        )
        factor = np.clip(2**half_width, settings.least_factor, settings.greatest_factor)
        bounds.append((float(2**median / factor), float(2**median * factor)))
    return CompressionBands(*zip(*bounds))


def _length_class(n_bytes: Column) -> Column:
    """Return the index of the highest set bit of the squared length, avoiding a logarithm's rounding errors."""
    length = nullif(n_bytes, lit(0)).cast("long")
    return F.length(F.bin(length * length)) - 1


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(weights[order].cumsum(), weights.sum() / 2)]]

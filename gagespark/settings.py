"""Study settings and plant-specific constants shared by the analyses."""

import math
from dataclasses import dataclass

from gagespark.errors import StudyError

# Maximum number of passing runs retained per unit.
MAX_RUNS = 3

# Converts a mean range to a standard deviation. This value assumes three readings each of about
# eleven units; see the `d2_lookup` table for other study designs.
D2 = 1.714

# Histogram bin width, as a fraction of the tolerance.
BIN_FRACTION = 0.05

# Chart padding beyond each limit, as a fraction of the tolerance.
CHART_MARGIN = 0.1

# The comparator of a two-sided limit: greater or equal, less or equal.
TWO_SIDED_COMPARATOR = "GELE"

# Serial shared by all testers' check units. It does not identify a single physical unit.
CHECK_UNIT_SERIAL = "CHECK-UNIT"

# Name of the outcome parameter that records a run's ambient temperature.
TEMPERATURE_PARAMETER = "ambient_temp"


@dataclass(frozen=True)
class StudySettings:
    """Configuration for running a study.

    With `force`, inconsistent limits for a parameter produce a warning instead of an error. With
    `draw`, the charts are also rendered as images.
    """

    max_runs: int = MAX_RUNS
    d2: float = D2
    force: bool = False
    bin_fraction: float = BIN_FRACTION
    draw: bool = False

    def __post_init__(self):
        for name in ("max_runs", "d2", "bin_fraction"):
            if not 0 < getattr(self, name) < math.inf:
                raise StudyError(
                    f"{name} must be positive and finite, not {getattr(self, name)}"
                )

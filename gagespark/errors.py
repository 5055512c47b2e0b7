"""Exceptions raised when a study rejects its input."""

from collections.abc import Sequence

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class StudyError(ValueError):
    """The input or the settings cannot produce a reliable study."""


class FailedChecksError(StudyError):
    """The log is readable but fails the study's data quality checks."""


class MissingColumnsError(StudyError):
    """The input has none of the accepted headers for one or more required columns."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        self.available = list(available)
        available_text = ", ".join(available).replace(
            BYTE_ORDER_MARK, "<byte-order mark>"
        )
        super().__init__(
            f"missing columns: {', '.join(missing)}; available: {available_text}"
        )

"""Fault injection helpers that crash a job immediately before or after a batch commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import Mock, patch

import pytest

from gagespark.sources import store


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Simulate a crash after the job writes all its tables but before it commits the batch."""
    failing_commit = Mock(side_effect=OSError("power cut"))
    with patch.object(store, "make_folder", failing_commit), pytest.raises(
        Exception, match="power cut"
    ):
        yield


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Simulate a crash after the job commits the batch but before it returns to the caller."""
    original_make_folder = store.make_folder

    def commit_then_fail(*args):
        original_make_folder(*args)
        raise OSError("power cut")

    with patch.object(store, "make_folder", commit_then_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield

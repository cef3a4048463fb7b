"""Fault injection helpers that fail a job at a chosen point."""

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from sitemill.sources.files import Location

_original_write_text = Location.write_text
_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def fail_before_commit(table: str, after: int = 0) -> AbstractContextManager:
    """Inject and expect a failure after data is written to `table` but before it is committed.

    `table` is a suffix of the table's path. The first `after` commits succeed.
    """
    commit_counter = count()

    def write_or_fail(location: Location, text: str) -> None:
        if f"{table}/commits/" in str(location) and next(commit_counter) >= after:
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        _original_write_text(location, text)

    return _inject_write_failure(write_or_fail)


def fail_after_batch(table: str, batch_id: int) -> AbstractContextManager:
    """Inject and expect a failure immediately after `table` commits `batch_id`."""

    def write_then_fail(location: Location, text: str) -> None:
        _original_write_text(location, text)
        if (
            f"{table}/commits/" in str(location)
            and json.loads(text)["highest_batch"] == batch_id
        ):
            raise OSError(_INJECTED_FAILURE_MESSAGE)

    return _inject_write_failure(write_then_fail)


@contextmanager
def _inject_write_failure(
    write_text: Callable[[Location, str], None],
) -> Iterator[None]:
    with patch.object(Location, "write_text", write_text), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield

"""Fault injection around ``TableStore`` commits."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyline.sources.store import TableStore


@contextmanager
def stopping(failure_point: str):
    """Expect the enclosed job to die just "before commit" or just "after commit"."""
    original_commit = TableStore.commit

    def failing_commit(store: TableStore) -> None:
        if failure_point == "after commit":
            original_commit(store)
        raise RuntimeError("stopped by the test")

    with patch.object(TableStore, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

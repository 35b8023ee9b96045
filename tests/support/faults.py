"""Fault injection for failing a job after its data files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tillhouse.storage.files import Folder


@contextmanager
def stopped_while_writing(
    table: str, write: int = 1, finished: bool = False
) -> Iterator[None]:
    """Inject a failure just before the ``write``-th commit to ``table`` and expect the block to raise.

    If ``finished`` is true, fail just after the commit, before any post-commit step runs.
    """
    original_add_text = Folder.add_text
    write_counter = count(1)

    def failing_add_text(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}") and next(write_counter) == write
        if finished or not should_fail:
            original_add_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Folder, "add_text", failing_add_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

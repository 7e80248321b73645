"""Fault injection for table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from sluicebox.sources.files import Location


@contextmanager
def failing_once(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Fail the next write to a table, either just before or just after it is committed."""
    original_move_over = Location.move_over
    failed_targets = []

    def failing_move_over(source: Location, target: Location) -> None:
        should_fail = f"/{table_name}/" in target.path and not failed_targets
        if after_writing or not should_fail:
            original_move_over(source, target)
        if should_fail:
            failed_targets.append(target)
            raise OSError("storage outage made up for the test")

    with patch.object(Location, "move_over", failing_move_over):
        yield
    assert failed_targets, f"nothing was written to {table_name}"

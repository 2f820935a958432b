"""Fault injection that simulates a job crash at a chosen commit."""

from contextlib import contextmanager

import pytest

from tallyvault.sources.folders import Location

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(marker: str, published: bool):
    """Fail the first commit containing ``marker`` and all later ones; expect the block to raise.

    Data files are already written. With ``published``, that commit is persisted before raising.
    """
    original_create_text = Location.create_text
    failures = []

    def failing_create_text(location: Location, text: str) -> None:
        if not failures and (marker not in text or published):
            original_create_text(location, text)
        if failures or marker in text:
            failures.append(True)
            raise InterruptedError(FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(Location, "create_text", failing_create_text)
        yield

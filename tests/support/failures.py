"""Fault injection for failing a job at a specific call."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stops_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise if ``when(*args)`` is true, and expect that error from the block."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield

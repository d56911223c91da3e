"""Fault injection helpers that simulate a job crashing mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(owner: object, step: str, calls: int = 1) -> Iterator[None]:
    """Inject a crash after `step` completes `calls` times and assert that it fails the block."""
    original, results = getattr(owner, step), []

    def call_then_crash(*args: object, **kwargs: object) -> object:
        results.append(original(*args, **kwargs))
        if len(results) >= calls:
            raise SimulatedCrash(f"stopped after {step}")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped after"
    ):
        patch.setattr(owner, step, call_then_crash)
        yield

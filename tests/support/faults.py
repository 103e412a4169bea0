"""Fault injection for simulating a job crash at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Patch ``owner.step`` to raise and assert that the enclosed job fails. With ``after``, run the step first."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with mock.patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

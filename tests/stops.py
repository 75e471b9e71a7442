"""Fault injection to simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner, name: str, when=lambda *args: True):
    """Patch ``owner.name`` to raise if ``when(*args)`` is true; expect that error from the block."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

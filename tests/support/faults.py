"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from contextlib import contextmanager
from unittest import mock

import pytest


class InjectedFailure(RuntimeError):
    """The job was stopped by a test."""


@contextmanager
def stopped_at(owner, name):
    """Patch ``owner.name`` to fail without running, and assert the block raises that failure."""
    with mock.patch.object(owner, name, side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        yield


@contextmanager
def stopped_after(owner, name):
    """Patch ``owner.name`` to fail after completing, and assert the block raises that failure."""
    original = getattr(owner, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise InjectedFailure("stopped by a test")

    with mock.patch.object(owner, name, call_then_fail), pytest.raises(
        Exception, match="by a test"
    ):
        yield

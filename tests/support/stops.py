"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest


class SimulatedCrash(BaseException):
    """Extends BaseException to bypass cleanup in the job's `except Exception` handlers."""


@contextmanager
def stopping(owner, method, after=False, skip=0, error=SimulatedCrash):
    """Inject a failure into a method and assert that the enclosed block raises it.

    The first `skip` calls run normally. The next call raises `error` before the method runs, or
    after it returns if `after` is true.
    """
    original = getattr(owner, method)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) != skip:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise error("stopped by the test")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(BaseException, match="stopped by the test"):
            yield


def get_parquet_mtimes(directory):
    """Map the relative path of each Parquet file under a directory to its modification time."""
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }

"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped(
    table_class: type, method_name: str, path_suffix: str, after: bool
) -> Iterator[None]:
    """Inject a failure into a table method and assert that the enclosed block raises it.

    Only tables whose path ends with `path_suffix` are affected. The failure is raised after the
    original method runs if `after` is true, and before it runs otherwise.
    """
    original_method = getattr(table_class, method_name)

    def inject_failure(table, *args, **kwargs):
        if not table.path.endswith(path_suffix):
            return original_method(table, *args, **kwargs)
        if after:
            original_method(table, *args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(table_class, method_name, inject_failure)
        yield

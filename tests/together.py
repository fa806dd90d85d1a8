"""Run the cases of a slow test side by side. On small data, one job leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_JOBS = 4


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Call `check` with the parameter `name` of each selected test that uses the asking fixture.

    A test then passes or fails by taking the `result()` of its own outcome.
    """
    users = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = sorted({test.callspec.params["name"] for test in users})
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(check, name) for name in names}

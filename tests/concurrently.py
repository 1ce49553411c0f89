"""Run independent test cases concurrently, since a small Spark query uses only a few cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def check_cases(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[tuple, Future]:
    """Run ``check(*case)`` for the ``case`` of every selected test that uses the requesting fixture.

    Return one future per case. Each test calls ``result()`` on its future to re-raise any failure.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(check, *case) for case in cases}

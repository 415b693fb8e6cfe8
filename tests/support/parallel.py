"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

WORKERS = 4


@contextmanager
def started_cases(request, run):
    """Submit ``run(**params)`` for every selected test that uses the requesting fixture.

    Yields a function that takes a case's parameters, blocks until it finishes and returns its result.
    """
    pool = ThreadPoolExecutor(WORKERS)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            run, **item.callspec.params
        )
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
